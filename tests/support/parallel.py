"""Run parametrized test cases concurrently, since a single query on small inputs leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

WORKERS = 6


def run_selected_cases(request, run_case: Callable) -> dict[object, Future]:
    """Call ``run_case(case)`` for each selected test that uses the calling fixture, and return futures by case."""
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params["case"]
        for item in items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(WORKERS) as pool:
        return {case: pool.submit(run_case, case) for case in dict.fromkeys(cases)}
