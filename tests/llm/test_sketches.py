import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.sketches import rollup_sketches, quantiles, build_quantile_sketch
from tests.comparing import assert_same_rows


def test_merged_sketches_match_global_sketch_and_preserve_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(1000))
    groups = np.arange(len(values)) % 3
    df = spark.createDataFrame(
        pa.table({"part": [*groups.tolist(), 0], "value": [*values.tolist(), None]})
    )
    merged_df = rollup_sketches(
        build_quantile_sketch(df, ["part"], "value", 0.01), ["part"]
    )
    assert_same_rows(
        merged_df.where("depth = 0").select("bucket", "count"),
        build_quantile_sketch(df, [], "value", 0.01).collect(),
    )

    probabilities = {"low": 0.1, "median": 0.5, "top": 0.99}
    for row in quantiles(merged_df, probabilities).collect():
        group_values = values[groups == row.part] if row.depth else values
        exact = np.quantile(
            group_values, list(probabilities.values()), method="inverted_cdf"
        )
        assert row.n == len(group_values) and [
            row[name] for name in probabilities
        ] == pytest.approx(exact, rel=0.0101)
