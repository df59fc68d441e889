"""Reference SQL statements kept beside the jobs they restate.

Each ``<name>.sql`` file in this folder states, for the default parameters and in
plain DuckDB/PostgreSQL-style SQL over views named after the input tables, what
the job of the same name returns.  The test-suite runs them with DuckDB and
compares the answers with the Spark jobs.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
