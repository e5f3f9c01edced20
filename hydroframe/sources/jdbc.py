"""Parallel reads from a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_SECRET_KEYS = ("password", "user", "sslpassword", "sslkey")


def jdbc_options(url: str, table: str, properties: Mapping[str, str] | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 connect_timeout_s: int = 10, query_timeout_s: int = 0, fetch_size: int = 10_000,
                 require_ssl: bool = True) -> dict[str, str]:
    """Reader options for a (possibly partitioned) JDBC read of ``table``.

    Credentials must come in ``properties``, never in the URL, so they stay
    out of plans and logs.  PostgreSQL connections require TLS unless told
    otherwise, and every connection gets a connect and login timeout.
    """
    if any(k in url.lower() for k in ("password=", "user=")):
        raise ValueError("pass credentials in properties, not in the URL")
    opts = {
        "url": url,
        "dbtable": table,
        "fetchsize": str(fetch_size),
        "queryTimeout": str(query_timeout_s),
        "connectTimeout": str(connect_timeout_s),
        "loginTimeout": str(connect_timeout_s),
    }
    if require_ssl and url.startswith("jdbc:postgresql:") and "sslmode" not in url:
        opts["sslmode"] = "require"
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs bounds and a partition count")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None, **kwargs) -> DataFrame:
    """Read ``table`` over JDBC, split into ``num_partitions`` parallel queries.

    Spark strides the numeric ``partition_column`` between the bounds; the
    first stride also takes values below ``lower_bound`` and NULLs and the last
    takes values above ``upper_bound``, so every row is read exactly once
    whatever the bounds.  Without a partition column the read is one query.
    """
    opts = jdbc_options(url, table, properties, partition_column, lower_bound, upper_bound, num_partitions,
                        **kwargs)
    return spark.read.format("jdbc").options(**opts).load()


def read_jdbc_spread(spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int,
                     properties: Mapping[str, str] | None = None, **kwargs) -> DataFrame:
    """A partitioned read whose bounds come from the column's own minimum and maximum.

    One small aggregate query (pushed to the database) fetches the bounds; the
    table is then read in ``num_partitions`` strides between them.
    """
    bounds_sql = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
    row = read_jdbc(spark, url, bounds_sql, properties, **kwargs).first()
    if row is None or row["lo"] is None:
        return read_jdbc(spark, url, table, properties, **kwargs)
    return read_jdbc(spark, url, table, properties, partition_column, int(row["lo"]), int(row["hi"]) + 1,
                     num_partitions, **kwargs)


def redacted(properties: Mapping[str, str]) -> dict[str, str]:
    """``properties`` with secrets masked, for logging."""
    return {k: ("***" if k.lower() in _SECRET_KEYS else v) for k, v in properties.items()}
