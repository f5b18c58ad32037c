"""Tests for ingesting a raw point-of-sale export without cleaning it. The malformed CSV lines are synthetic."""

import pytest
from pyspark.sql.types import StructType

from starkiln.errors import BadDataError
from starkiln.plans.pizza import export
from starkiln.sources.layers import Layer
from tests.support import rows_of


def test_malformed_line_keeps_its_id_only_when_unambiguous(spark, tmp_path):
    header = ",".join(StructType.fromDDL(export.PIZZA_LINES.schema).names)
    lines = [
        '1,7," a,""b"" ",1,5/3/2024,9:05:00,inf',
        "2" + "," * 12,
        '3,"open',
        '4"4,7',
        "5,seven",
    ]
    path = tmp_path / "till.csv"
    layer = Layer(spark, f"{tmp_path}/layer", "pizza-ingest")
    path.write_text("\n".join([header, *lines]))

    with pytest.raises(BadDataError, match="till.csv"):
        export.ingest_csv(spark, str(path), layer, strict=True)
    assert not layer.current()

    ingested_df = export.ingest_csv(spark, str(path), layer)
    assert rows_of(
        ingested_df.select(
            "pizza_id", "pizza_name_id", "order_date", "unit_price", "reject_reason"
        )
    ) == [
        (1, ' a,"b" ', "5/3/2024", None, None),
        (2, None, None, None, "surplus_fields"),
        (3, None, None, None, "broken_quoting"),
        (5, None, None, None, "bad_value"),
        (None, None, None, None, "broken_quoting"),
    ]
    assert {
        row.line_text for row in layer.read(export.MALFORMED_LINES).collect()
    } == set(lines[1:])
