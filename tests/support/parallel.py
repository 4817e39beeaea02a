"""Run a module's test cases concurrently. On small data, single-core Spark planning dominates."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def submit_cases(
    request, run_case: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` for each selected ``case`` parameter value. Call from a fixture."""
    items = (item for item in request.session.items if item.module is request.module)
    cases = [
        item.callspec.params["case"] for item in items if "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run_case, case) for case in dict.fromkeys(cases)}
    finally:
        pool.shutdown(cancel_futures=True)
