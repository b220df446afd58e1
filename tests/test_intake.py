import math
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docktally import Books, InputError, RateCard, queries
from docktally.operators import intake
from docktally.plans import joins
from docktally.sources import readers, schemas
from tests import samples
from tests.comparison import get_physical_plan
from tests.plan_watch import ExecutionMetrics
from tests.samples import make_invoice_line, make_shipment


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(intake, "MIN_BYTES_FOR_LABEL_PASS", 0)


@pytest.mark.parametrize(
    ("min_bytes", "max_repeated"), [(1 << 30, 100), (0, 100), (0, 1)]
)
def test_manifest_rows_get_first_matching_status(
    spark, card, monkeypatch, min_bytes, max_repeated
):
    monkeypatch.setattr(intake, "MIN_BYTES_FOR_LABEL_PASS", min_bytes)
    monkeypatch.setattr(intake, "MAX_REPEATED_LABELS", max_repeated)
    rows = [
        *[make_shipment("copied", client=None)] * 3,
        make_shipment("null and bad", zone=None, manifest_weight_lb=-1.0),
        make_shipment("bad and unknown", manifest_weight_lb=math.nan, tier="key"),
        make_shipment("unknown", service="GROUND "),
        *(
            make_shipment("two weights", manifest_weight_lb=pounds)
            for pounds in (1.0, 1.0, 2.0)
        ),
        *(make_shipment("one good", das_type=das_type) for das_type in (0, 4)),
        *[make_shipment(None)] * 2,
    ]
    deduplicator = intake.ManifestDeduplicator(samples.manifest(spark, rows))
    accepted_df = deduplicator.accepted(card)
    rejected_rows = deduplicator.rejected(card).collect()

    assert [(row.tracking_id, row.copies) for row in accepted_df.collect()] == [
        ("copied", 3)
    ]
    assert {(row.tracking_id, row.copies, row.status) for row in rejected_rows} == {
        ("null and bad", 1, "missing_value"),
        ("bad and unknown", 1, "bad_measure"),
        ("unknown", 1, "unknown_code"),
        ("two weights", 2, "conflicting_key"),
        ("two weights", 1, "conflicting_key"),
        ("one good", 1, "conflicting_key"),
        ("one good", 1, "unknown_code"),
        (None, 2, "missing_value"),
    }
    assert 3 + sum(row.copies for row in rejected_rows) == len(rows)


def test_only_rows_with_duplicate_tracking_ids_are_shuffled(spark, card, as_if_large):
    manifest = samples.make_numbered_manifest(spark, 50_500, "id % 50000")
    counts_df = (
        intake.ManifestDeduplicator(manifest).accepted(card).groupBy("copies").count()
    )
    assert sorted(counts_df.collect()) == [(1, 49_500), (2, 500)]
    assert ExecutionMetrics(counts_df).rows_shuffled("tracking_id") < 1010


def test_audit_reuses_join_shuffle_for_deduplication(spark, year_dir, as_if_large):
    plan = get_physical_plan(Books(spark, year_dir).screened)
    assert (plan.count("Exchange"), plan.count("FileScan")) == (2, 2)


def test_bitmap_false_positives_are_accepted(spark, card, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    deduplicator = intake.ManifestDeduplicator(
        samples.make_numbered_manifest(spark, 1020, "id % 1000")
    )
    assert sorted(deduplicator.accepted(card).groupBy("copies").count().collect()) == [
        (1, 980),
        (2, 20),
    ]
    assert deduplicator.rejected(card).isEmpty()


def test_invoice_lines_get_first_matching_status(spark, card):
    shipment = samples.make_rated_shipments(spark, card, [make_shipment()]).first()
    lines = [
        *[
            make_invoice_line(
                shipment, 1, tracking_id=None, zone_billed=None, billed_total=1.0
            )
        ]
        * 2,
        make_invoice_line(shipment, 2, shipped_scan=None, billed_total=-1.0),
        *[make_invoice_line(shipment, 3, billed_base=-1.0, billed_peak=2)] * 2,
        make_invoice_line(shipment, 4, billed_fuel=math.inf),
        make_invoice_line(shipment, 5, carrier="Vantrel"),
        make_invoice_line(shipment, 6, billed_residential=-1),
    ]
    invoices = samples.invoices(spark, lines)
    accepted_df = intake.accepted_lines(invoices, card).select(
        "invoice_line_id", "copies"
    )
    rejected_df = intake.get_rejected_invoice_lines(invoices, card).select(
        "invoice_line_id", "copies", "status"
    )

    assert accepted_df.collect() == [(1, 2)]
    assert sorted(rejected_df.collect()) == [
        (2, 1, "missing_value"),
        (3, 2, "bad_amount"),
        (4, 1, "bad_amount"),
        (5, 1, "unknown_code"),
        (6, 1, "unknown_code"),
    ]


def test_only_duplicate_invoice_lines_are_shuffled(spark, card, as_if_large):
    line_df = samples.invoices(
        spark,
        [
            make_invoice_line(
                samples.make_rated_shipments(spark, card, [make_shipment()]).first(), 0
            )
        ],
    )
    exploded_df = line_df.selectExpr(
        "* EXCEPT (invoice_line_id)", "explode(sequence(1L, 50500L)) AS number"
    )
    invoices = exploded_df.selectExpr(
        "number % 50000 AS invoice_line_id", "* EXCEPT (number)"
    ).localCheckpoint()
    counts_df = (
        intake.accepted_lines(invoices, card)
        .groupBy("copies")
        .agg({"billed_total": "count"})
    )
    assert sorted(counts_df.collect()) == [(1, 49_500), (2, 500)]
    assert ExecutionMetrics(counts_df).rows_shuffled("billed_total") < 1010


def test_input_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="shipment_manifest is missing"):
        readers.read_table(spark, str(tmp_path), schemas.MANIFEST)
    with pytest.raises(InputError, match="carrier_services is missing"):
        RateCard.read(spark, str(tmp_path))

    input_dir = samples.write_input_tables(tmp_path)
    for table_name, column in (
        ("shipment_manifest", "zone"),
        ("fuel_rates", "fuel_pct"),
    ):
        path = tmp_path / f"{table_name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(InputError, match="shipment_manifest lacks .* zone"):
        readers.read_stream(spark, input_dir, schemas.MANIFEST)
    with pytest.raises(InputError, match="fuel_rates lacks .* fuel_pct"):
        RateCard.read(spark, input_dir)


def test_wider_types_are_cast_and_error_label_is_optional(spark, card, tmp_path):
    line = make_invoice_line(
        samples.make_rated_shipments(spark, card, [make_shipment()]).first(), 1
    )
    source_table = pa.Table.from_pylist([line | {"note": "extra"}]).drop_columns(
        "error_label"
    )
    pq.write_table(source_table, tmp_path / "invoice_lines.parquet")
    lines = readers.read_table(spark, str(tmp_path), schemas.INVOICES)

    assert dict(lines.dtypes) == schemas.INVOICES.columns
    assert lines.first().asDict() == line


def test_oversized_or_incomplete_rate_card_is_rejected(spark, card):
    oversized_df = spark.range(readers.MAX_SETTINGS_ROWS + 1).selectExpr(
        "string(id) AS service", "2 AS zone", "1 AS transit_days"
    )
    with pytest.raises(InputError, match="has over"):
        readers.collect_settings_rows(oversized_df, schemas.TRANSIT)
    with pytest.raises(InputError, match="no transit time, discount or fuel"):
        replace(card, fuel_index={})


def test_missing_lookup_table_fails_only_dependent_queries(spark, tmp_path):
    input_dir = samples.write_input_tables(tmp_path, [make_shipment()])
    (tmp_path / "transit_times.parquet").unlink()
    books = Books(spark, input_dir)
    assert books.shipments.select("expected_total").collect() == [(23.1,)]
    with pytest.raises(Exception, match="transit_times is missing"):
        books.shipments.select("delivered_late").collect()
    with pytest.raises(InputError, match="transit_times is missing"):
        books.card.require()
