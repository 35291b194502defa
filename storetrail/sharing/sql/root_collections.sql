SELECT catalog_name, try_cast(collections_json AS JSON) ->> '$.value[0].name' AS root_collection FROM catalog_listings
