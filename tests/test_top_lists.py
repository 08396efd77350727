"""Top-k rankings avoid unnecessary computation on the rows they exclude."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, when

from railweave.functions.parsing import significant
from railweave.operators import ranking
from railweave.operators.lines import count_stations


@pytest.mark.parametrize("sign", [1, -1])
def test_top_k_rounds_only_candidate_values(spark, monkeypatch, sign):
    def round_or_raise(value):
        return when(F.abs(value) < 0.5, raise_error("trailing")).otherwise(
            significant(value)
        )

    monkeypatch.setattr(ranking, "significant", round_or_raise)
    rank_expr = f"{sign} * if(id < 10, 1 + id * 1e-14, 1 / id) AS rank"
    ranks_df = spark.range(1_000).selectExpr("id", rank_expr)
    top_df = ranking.top_k(ranks_df, "rank", 3, ["id"], lowest=sign < 0)
    assert [(row.place, row.id) for row in top_df.collect()] == [(1, 0), (2, 1), (3, 2)]


def test_name_count_prunes_station_key_column(spark, capsys):
    stops_df = spark.range(9).selectExpr(
        "id % 2 line_name", "id station_name", "md5('k' || id) key"
    )
    counts_df = count_stations(stops_df.withColumnRenamed("key", "station_key"))
    counts_df.select("line_name", "n_names").explain()
    assert "md5" not in capsys.readouterr().out
