"""Run user-supplied SQL over named source tables and store the results with the query text.

A query references a source DataFrame as ``{name}``, a catalog table by its name, and the period
bounds as the ``:start`` and ``:end`` parameters, both yyyy-MM-dd strings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import quoted
from modelyard.functions.dates import Period
from modelyard.runtime import create_literal_df
from modelyard.sources.store import Store, Table

Sources = Mapping[str, DataFrame]

DAY_PATTERN = r"\A\d\d\d\d-\d\d-\d\d\z"
# Partition values that Spark can escape on any file system and does not read back as null.
PARTITION_VALUE_PATTERN = r"\A(?!__HIVE_DEFAULT_PARTITION__\z)[ -~]{1,80}\z"


def build_date_range_query(source_name: str, leave_out: Sequence[str] = ()) -> str:
    """Build an import query for rows whose ``dt`` is a yyyy-MM-dd string within the period."""
    projection = f"* EXCEPT ({', '.join(map(quoted, leave_out))})" if leave_out else "*"
    return (
        f"SELECT {projection} FROM {{{source_name}}} "
        f"WHERE dt >= :start AND dt <= :end AND dt RLIKE r'{DAY_PATTERN}'"
    )


def run_query(
    spark: SparkSession, query: str, sources: Sources, period: Period
) -> DataFrame:
    """Run an import query for the given period."""
    return spark.sql(
        query, {"start": str(period.start), "end": str(period.end)}, **sources
    )


def import_dataset(
    table: Table, query: str, sources: Sources, period: Period
) -> DataFrame:
    """Replace a table with a query's result, recording the SQL and period as version metadata."""
    df = run_query(table.spark, query, sources, period)
    return table.replace(df, query=query, start=str(period.start), end=str(period.end))


def run_statement(spark: SparkSession, statement: str, sources: Sources) -> None:
    """Execute a DDL or DML statement and discard the result."""
    spark.sql(statement, **sources)


def build_datamodel(
    store: Store, table_name: str, statement: str, sources: Sources
) -> DataFrame:
    """Create or replace a named table from a SELECT statement for use by downstream imports."""
    store.publish(store.spark.sql(statement, **sources), table_name, query=statement)
    return store.published(table_name)


def write_partitioned_by_day(table: Table, rows: DataFrame) -> DataFrame:
    """Write rows partitioned by ``dt`` so imports can use partition pruning.

    Rows whose ``dt`` is not a valid partition value (e.g. empty, too long or non-ASCII) go to the
    null partition, with the original value preserved in ``malformed_dt``.
    """
    is_valid = F.col("dt").rlike(PARTITION_VALUE_PATTERN)
    flagged_df = rows.withColumn("malformed_dt", F.when(~is_valid, F.col("dt")))
    return table.replace(
        flagged_df.withColumn("dt", F.when(is_valid, F.col("dt"))), folders_by=["dt"]
    )


def merge_result_files(table: Table, input_dir: str, key_schema: str) -> DataFrame:
    """Recursively load all Parquet files in a directory into one table, merging their schemas.

    ``key_schema`` declares the columns common to all files. An empty directory yields only these.
    """
    merged_df = create_literal_df(table.spark, [], key_schema)
    try:
        results_df = table.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True
        ).parquet(input_dir)
        merged_df = merged_df.unionByName(results_df, allowMissingColumns=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return table.replace(merged_df)
