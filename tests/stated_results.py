"""Reference SQL for each job that has it, read from the constant named after the job in its sibling ``*_sql`` module."""

from importlib import import_module

from tillflow.cli import get_jobs


def _find_expected_sql(job_name: str, module_name: str) -> str | None:
    constants = vars(import_module(f"{module_name}_sql"))
    return constants.get(job_name.removeprefix("stream_").upper())


EXPECTED_SQL = {
    job: sql
    for name, job in get_jobs().items()
    if (sql := _find_expected_sql(name, job.__module__))
}
