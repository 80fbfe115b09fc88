"""Stateful stream-static lookup for a table that is too large to broadcast or to rescan in every micro-batch.

The table is loaded into the state store once, with the first batch. Each state entry holds a few hundred keys,
so a batch reads at most that many per lookup key, regardless of the table size.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, pmod, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.functions.columns import column, shuffle_key
from riskloom.sources.folders import Folder
from riskloom.streaming.live_table import frozen

KEYS_PER_ENTRY = 512


def count_by_lookup(
    stream_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value: str,
    by: Sequence[str],
    out: Folder,
) -> DataFrame:
    """Return a stream of per-batch partial counts, grouped by ``by`` and the ``value`` looked up in ``lookup_df``.

    Rows with a null or unmatched key are dropped. Nulls in other columns are grouped like any other value.
    ``lookup_df`` is read only when the stream first starts. The consumer must evaluate every batch of the result.
    """
    key_type, value_type, by = (
        lookup_df.schema[key].dataType,
        lookup_df.schema[value].dataType,
        list(by),
    )
    # Cast keys and values to strings, because pandas loses precision on large integers in a column with nulls.
    key_str = column(key).try_cast(key_type).cast("string").alias("key")

    def write_snapshot(folder: Folder) -> None:
        lookup_df.select(
            key_str, column(value).cast("string").alias("value")
        ).write.parquet(f"{folder.path}/lookup")
        n_keys = out.spark.read.parquet(f"{folder.path}/lookup").count()
        folder.write_document("entries.json", n_keys // KEYS_PER_ENTRY + 1)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(["key", *by], use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from counts.rename_columns(batch.column_names).to_batches()

    def join_with_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        keys, values = map(list, state.getOption or ([], []))
        counts = None
        for pdf in pdfs:
            is_lookup_row = pdf["count"] == 0
            keys += list(pdf["key"][is_lookup_row])
            values += list(pdf["value"][is_lookup_row])
            counts = (
                pd.concat([counts, pdf[~is_lookup_row]])
                .groupby(["key", "group"], as_index=False)["count"]
                .sum()
            )
        if keys and not state.exists:
            state.update((keys, values))
        matched = counts.merge(
            pd.DataFrame({"key": keys, "value": values}, dtype=object), on="key"
        )
        if len(matched):
            totals = matched.groupby(["group", "value"], as_index=False, dropna=False)[
                "count"
            ].sum()
            yield totals.astype({"value": object})

    snapshot = frozen(out, write_snapshot)
    lookup_stream = out.spark.readStream.schema("key string, value string").parquet(
        f"{snapshot.path}/lookup"
    )
    keyed_df = stream_df.select(key_str, *by, lit(1).cast("long").alias("count"))
    # Pre-aggregate before the shuffle so that a hot key does not send all its rows to one task.
    counts_df = keyed_df.mapInArrow(pre_aggregate, keyed_df.schema.toNullable())
    counts_df = counts_df.select("key", to_json(struct(*by)).alias("group"), "count")
    union_df = counts_df.unionByName(
        lookup_stream.withColumn("count", lit(0)), allowMissingColumns=True
    ).dropna(subset="key")
    state_key = pmod(
        shuffle_key(col("key"), 0, "entry"), lit(snapshot.read_document("entries.json"))
    )
    matched_df = (
        union_df.withColumn("entry", state_key)
        .groupBy("entry")
        .applyInPandasWithState(
            join_with_state,
            outputStructType="group string, value string, count long",
            stateStructType="keys array<string>, values array<string>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    parsed_df = matched_df.withColumn(
        "group", from_json("group", keyed_df.select(*by).schema)
    )
    return parsed_df.select(
        "group.*", col("value").cast(value_type).alias(value), "count"
    )
