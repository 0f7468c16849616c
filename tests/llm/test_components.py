"""Connected components, with nodes that have very many links."""

import random

from pyspark.sql import functions as F

from postlytics.llm.components import _with_least, connected_components


def test_components_match_a_plain_search(spark):
    draw = random.Random(2)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(160)] + [(7, i) for i in range(1000, 1400)] + [(None, 3), (5, 5)]
    root = {x: x for link in links if None not in link for x in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == root and len(got) == len(root)


def test_links_of_one_node_are_spread(spark):
    links = spark.range(5000).select(F.lit(-1).cast("long").alias("high"), F.col("id").alias("low"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in _with_least(links).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(sizes) < 1500
