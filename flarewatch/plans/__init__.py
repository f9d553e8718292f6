"""Named jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
documented defaults.  Jobs that must leave outputs behind (quarantine tables,
new table versions, model artefacts) write them under the session's shared
work folder (``spark.checkpoint.dir``).
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Independent DuckDB SQL stating what job ``name`` returns on default
    parameters, over views named after the tables; used to test the job."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in (resources.files(__package__) / "sql").iterdir() if p.name.endswith(".sql"))
