"""Log sharing between customers and analysts: accounts, catalogs, invitations and share planning."""
