"""Tests that key checks scale their parallelism with input size, regardless of the session's shuffle partitions."""

import pytest
from pyspark.sql import functions as F
from gatewright.operators.integrity import missing_parents, repeated_keys
from gatewright.schema import SESSIONS, STORED_TABLES
from tests.made_up import session
from tests.support import settings, values

NUM_LINES = 20_000


@pytest.mark.parametrize(
    ("check", "findings"),
    [(repeated_keys, NUM_LINES // 2), (missing_parents, NUM_LINES - 2)],
)
def test_partition_count_scales_with_input_size(spark, monkeypatch, check, findings):
    monkeypatch.setattr("gatewright.plans.sizes.INPUT_BYTES_PER_TASK", 4000)
    columns = {
        field.name: F.lit(None).cast(field.type)
        for table in STORED_TABLES
        for field in table.fields
    }
    columns |= {
        "table_name": F.expr("IF(line_id < 2, 'utilisateurs', 'logs_connexion')"),
        "id": F.expr("line_id DIV 2"),
        "utilisateur_id": F.col("line_id"),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        violations_df = check(
            spark.range(NUM_LINES).toDF("line_id").withColumns(columns)
        )
        rows_per_partition = values(
            violations_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert (
        sum(rows_per_partition) == findings and max(rows_per_partition) < findings / 20
    )
