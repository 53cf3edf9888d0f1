"""Test that lookup joins match a regular join when the lookup is too large to broadcast."""

import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tickerlake.operators import lookups
from tickerlake.queries import headlines, mentions, streams
from tickerlake.sources.scratch import materialize


@pytest.fixture
def as_at_scale(monkeypatch):
    """Lower thresholds so lookup sizes and the number of hot keys exceed the broadcast limits."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(lookups, "HOT_KEYS", 3)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_join_lookup_handles_hot_null_and_unmatched_keys(spark, as_at_scale, how):
    id_col = col("id")
    join_key = when(id_col < 400, id_col % 2).when(id_col < 700, id_col % 100)
    skewed_df = spark.range(800).withColumn("key", join_key)
    lookup_df = materialize(
        spark.range(1, 90).select(id_col.alias("key"), (-id_col).alias("value"))
    )
    assert not lookups.fits_broadcast(lookup_df)
    joined_df = lookups.join_lookup(skewed_df, lookup_df, "key", how=how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_broadcast_requires_known_table_size(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "a folder"))
    assert lookups.fits_broadcast(spark.read.parquet(str(tmp_path / "a folder")))
    assert not lookups.fits_broadcast(spark.range(10))


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (headlines, "story_clusters"),
        (mentions, "headline_price_reaction"),
        (streams, "stream_mention_bursts"),
    ],
)
def test_queries_match_sql_when_lookups_exceed_broadcast_threshold(
    spark, small_inputs, sql, as_at_scale, module, name
):
    expected = sql(small_inputs, getattr(module, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(module, name)(spark, small_inputs), expected)
