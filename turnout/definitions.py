"""What the jobs return, stated as plain SQL for DuckDB.

A job's definition is ``sql/<job>.sql`` in its package. It is written for ``DEFAULT_STUDY`` over
views named like the source tables, in the most direct way and with no regard for scale:
self-joins, all pairs, recursion. That keeps it independent of the job, which the tests compare
with it. Terms that several definitions use are in ``shared_terms.sql``.
"""

import re
from collections.abc import Callable
from dataclasses import replace
from importlib import resources

from turnout.study import DEFAULT_STUDY, Study, add_months


def get_sql_definition(job: Callable) -> str | None:
    """The complete query that defines a job's result; None if the job has no fixed result."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    definition = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_ctes(definition.read_text("utf-8"))
        if definition.is_file()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Make a query that uses the shared terms self-contained.

    In it, the path of one of the library's SQL files in braces stands for that file, ``{terms}``
    for the terms once more, and ``{terms_a_year_later}`` for those of a study a year later.
    """
    later = replace(DEFAULT_STUDY, start=add_months(DEFAULT_STUDY.start, 12))
    query = _expand_sql_includes(query).replace(
        "{terms}", _render_shared_ctes(DEFAULT_STUDY)
    )
    query = query.replace("{terms_a_year_later}", _render_shared_ctes(later))
    return f"{_render_shared_ctes(DEFAULT_STUDY)}\nSELECT * FROM (\n{query})\n"


def _expand_sql_includes(query: str) -> str:
    return re.sub(
        r"\{([\w/]+\.sql)\}",
        lambda path: _expand_sql_includes(_read_sql_file(path[1])),
        query,
    )


def _read_sql_file(path: str) -> str:
    return (resources.files("turnout") / path).read_text("utf-8")


def _render_shared_ctes(study: Study) -> str:
    terms = _read_sql_file("shared_terms.sql")
    for date in ("start", "end", "event_cutoff"):
        terms = terms.replace(f"{{{date}}}", str(getattr(study, date)))
    return terms
