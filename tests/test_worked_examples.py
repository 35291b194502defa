"""Check every report against hand-calculated expected results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from storetrail.plans import all_plans
from tests.builders import save
from tests.comparison import assert_rows
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Submit the selected examples to a thread pool up front, since running them serially would leave most cores idle."""
    root = tmp_path_factory.mktemp("examples")

    def check_example(plan: str) -> None:
        tables, columns, expected = EXAMPLES[plan]
        for name, rows in tables.items():
            save(root / plan, name, rows)
        assert_rows(
            all_plans()[plan](spark, str(root / plan)).select(*columns.split()),
            expected,
        )

    plans = [
        item.callspec.params["plan"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {plan: pool.submit(check_example, plan) for plan in plans}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", EXAMPLES)
def test_report_matches_worked_example(outcomes, plan):
    outcomes[plan].result()
