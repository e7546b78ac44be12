"""Field aliases and code-list (domain) bindings carried in field metadata.

Display aliases and domain names live in each ``StructField``'s metadata, which Spark keeps
in Parquet.  :func:`domain_usage` audits a whole lake: the dataset list is a DataFrame and
each task reads only the Parquet footers of its own datasets, so the audit scales with
the number of datasets, not their size.  :func:`values_outside_domains` also checks the values: it
reads a coded column only where the footer's statistics can't rule out a value outside the list.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALIAS_KEY = "alias"
DOMAIN_KEY = "domain"


def field_aliases(df: DataFrame, key: str = ALIAS_KEY) -> dict[str, str | None]:
    return {f.name: (f.metadata or {}).get(key) for f in df.schema.fields}


def apply_field_aliases(df: DataFrame, key: str = ALIAS_KEY) -> DataFrame:
    """Rename columns to their aliases; if the aliased names would collide, keep all physical names.

    A column without an alias keeps its physical name.  Names compare without case, as
    Spark resolves them.
    """
    aliases = field_aliases(df, key)
    target = [a if a else name for name, a in aliases.items()]
    if len({t.lower() for t in target}) != len(target):
        return df
    return df.select(*[F.col(f"`{name}`").alias(t) for name, t in zip(aliases, target)])


def with_field_metadata(df: DataFrame, key: str, values: dict[str, str]) -> DataFrame:
    """Attach ``key`` metadata to the named columns (other metadata kept)."""
    out = df
    for f in df.schema.fields:
        if f.name in values:
            out = out.withMetadata(f.name, {**(f.metadata or {}), key: values[f.name]})
    return out


def parquet_files(path: str) -> tuple[pafs.FileSystem, list[str]]:
    """The file system of ``path`` and the data files at or below it, in order."""
    uri = path if "://" in path or path.startswith("file:") else f"file://{path}"
    filesystem, root = pafs.FileSystem.from_uri(uri)
    if filesystem.get_file_info(root).type == pafs.FileType.File:
        return filesystem, [root]
    found = filesystem.get_file_info(pafs.FileSelector(root, recursive=True))
    return filesystem, sorted(
        i.path for i in found if i.type == pafs.FileType.File and i.base_name.endswith(".parquet") and not i.base_name.startswith(("_", "."))
    )


def _footer_domains(key: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spark_key = b"org.apache.spark.sql.parquet.row.metadata"

        for batch in batches:
            rows = []
            for dataset, kind, path in zip(batch["dataset"], batch["kind"], batch["path"]):
                filesystem, files = parquet_files(path)
                if not files:
                    continue
                with filesystem.open_input_file(files[0]) as handle:
                    schema = pq.read_schema(handle)
                found = {}
                meta = schema.metadata or {}
                if spark_key in meta:
                    for field in json.loads(meta[spark_key]).get("fields", []):
                        value = (field.get("metadata") or {}).get(key)
                        if value:
                            found[field["name"]] = value
                for field in schema:
                    value = (field.metadata or {}).get(key.encode())
                    if value and field.name not in found:
                        found[field.name] = value.decode()
                rows += [(dataset, kind, name, domain) for name, domain in found.items()]
            yield pd.DataFrame(rows, columns=["dataset", "kind", "field", "domain"])

    return read


def domain_usage(datasets: DataFrame, key: str = DOMAIN_KEY) -> DataFrame:
    """Every field bound to a named code list, over a table of ``(dataset, kind, path)``.

    Feature classes and plain tables are both listed (``kind`` says which).
    """
    return datasets.select("dataset", "kind", "path").mapInPandas(
        _footer_domains(key), "dataset string, kind string, field string, domain string"
    )


GROUP = "dataset string, field string, path string, file string, row_group int, codes array<string>, clean boolean"


def _row_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every row group of the coded fields; ``clean`` where its statistics prove that all values are codes."""
    for batch in batches:
        for dataset, field, path, codes in batch[["dataset", "field", "path", "codes"]].itertuples(index=False):
            filesystem, files = parquet_files(path)
            rows = []
            for file in files:
                with filesystem.open_input_file(file) as handle:
                    footer = pq.read_metadata(handle)
                place = footer.schema.names.index(field)
                for number in range(footer.num_row_groups):
                    group = footer.row_group(number)
                    known = group.column(place).statistics
                    empty = known is not None and known.has_null_count and known.null_count == group.num_rows
                    single = known is not None and known.has_min_max and known.min == known.max and known.min in codes
                    rows.append((dataset, field, path, file, number, codes, bool(empty or single)))
            yield pd.DataFrame(rows, columns=["dataset", "field", "path", "file", "row_group", "codes", "clean"])


def _outside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many values of each row group are no codes; only the coded column is read, as a dictionary."""
    for batch in batches:
        rows = []
        for dataset, field, path, file, number, codes in batch[["dataset", "field", "path", "file", "row_group", "codes"]].itertuples(index=False):
            filesystem, _ = pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
            with filesystem.open_input_file(file) as handle:
                column = pq.ParquetFile(handle, read_dictionary=[field]).read_row_group(number, columns=[field]).column(0)
            n = 0
            for chunk in column.chunks:
                uses = np.bincount(chunk.indices.drop_null().to_numpy(), minlength=len(chunk.dictionary))
                n += int(uses[[value not in codes for value in chunk.dictionary.to_pylist()]].sum())
            rows.append((dataset, field, n))
        yield pd.DataFrame(rows, columns=["dataset", "field", "n_outside"])


def values_outside_domains(datasets: DataFrame, codes: DataFrame, key: str = DOMAIN_KEY) -> DataFrame:
    """One row per field bound to a code list, with the number of its values outside the list.

    ``codes`` holds the lists as rows of ``domain`` and ``code``.  ``n_outside`` is null for fields whose
    list it lacks; null values count as fitting.  ``row_groups`` and ``row_groups_read`` tell how much of
    the data the statistics spared.
    """
    fields = domain_usage(datasets, key)
    lists = codes.groupBy("domain").agg(F.collect_set("code").alias("codes"))
    bound = fields.join(lists, "domain").join(datasets.select("dataset", "path"), "dataset")
    groups = bound.select("dataset", "field", "path", "codes").mapInPandas(_row_groups, GROUP)
    doubtful = groups.where(~F.col("clean")).repartition("file", "row_group")
    found = doubtful.mapInPandas(_outside, "dataset string, field string, n_outside long").withColumn("read", F.lit(1))
    spared = groups.where("clean").select("dataset", "field", F.lit(0).cast("long").alias("n_outside"), F.lit(0).alias("read"))
    counts = found.unionByName(spared).groupBy("dataset", "field").agg(
        F.sum("n_outside").alias("n_outside"), F.count(F.lit(1)).alias("row_groups"), F.sum("read").alias("row_groups_read")
    )
    return fields.join(counts, ["dataset", "field"], "left").select(
        "dataset", "kind", "field", "domain", "n_outside", "row_groups", "row_groups_read"
    )
