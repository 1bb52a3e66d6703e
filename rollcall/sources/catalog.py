"""Catalog tables: read by name, stage new versions, and put several in place together.

Names may carry a schema, or a catalog and a schema.  New versions are written
beside the published tables, under names of this run.  Once all are complete,
tables are renamed, which moves no data: the present version of each gets a
name of its own and stays as a way back, and the new one takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.schemas import TABLE_SCHEMAS
from rollcall.sources.tables import read_table, require_columns


def in_schema(schema: str | None, table: str) -> str:
    return f"{schema}.{table}" if schema else table


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table with the columns that its name declares, where it is one of the warehouse's."""
    table = spark.table(name)
    declared = TABLE_SCHEMAS.get(name.rpartition(".")[2].strip("`"))
    if declared is None:
        return table
    require_columns(table, declared.fieldNames())
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in declared])


def register_tables(spark: SparkSession, base_dir: str, tables, schema: str) -> None:
    """Make Parquet tables of a folder known to the catalog, where they lie; dropping them there leaves the files."""
    for table in tables:
        spark.catalog.createTable(in_schema(schema, table), f"{base_dir.rstrip('/')}/{table}.parquet", "parquet",
                                  read_table(spark, base_dir, table).schema)


def stage(df: DataFrame, name: str, run: str) -> str:
    """Write a new version of a table beside it, and return the new version's name."""
    staged = f"{name}_staged_{run}"
    df.write.format("parquet").saveAsTable(staged)
    return staged


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {new.rpartition('.')[2]}")


def replace_together(spark: SparkSession, staged: dict[str, str], run: str) -> None:
    """Put staged tables, by the name they are published under, in place of the present ones.

    A present version stays as ``<name>_until_<run>``.  If a step fails, those
    before it are taken back, so either all tables are new or none is.
    """
    done = []
    try:
        for name, new in staged.items():
            for old, to in ((name, f"{name}_until_{run}"), (new, name)):
                if old == new or spark.catalog.tableExists(old):
                    _rename(spark, old, to)
                    done.append((old, to))
    except Exception:
        for old, to in reversed(done):
            _rename(spark, to, old)
        raise
