"""Reference implementations of selected jobs in DuckDB SQL, used to test those jobs.

Each file is named after its job, reads the input tables as views of the same name, and may use the
CTEs in ``definitions.sql``.
"""

from importlib.resources import files


def with_sql_definitions(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to form a standalone statement."""
    definitions = files(__name__).joinpath("definitions.sql").read_text()
    return f"WITH\n{definitions}\nSELECT * FROM (\n{query}\n)"


def get_equivalent_sql(job_name: str) -> str:
    """Return the SQL statement that produces the same rows as the named job."""
    return with_sql_definitions(files(__name__).joinpath(f"{job_name}.sql").read_text())


def list_jobs_with_sql() -> list[str]:
    file_names = {entry.name for entry in files(__name__).iterdir()} - {
        "definitions.sql"
    }
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
