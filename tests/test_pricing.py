"""Tests for the discount cap simulation against hand-calculated results."""

from decimal import Decimal

import pytest

from tallyworks.cli import main
from tallyworks.plans.retail import jobs
from tests.support.compare import assert_same_rows
from tests.support.stops import stopped_at
from tests.support.tables import get_file_mtimes, order_lines

ORDER_LINES = [
    ("table", "Tables", "60", "0.40", "-25"),
    ("table", "filed elsewhere", "100", "0.15", "0"),
    ("sofa", "Sofas", "-50", "0.50", "10"),
    ("sofa", "Sofas", "0", "1.00", "-90"),
    ("lamp", None, "70", "0.30", None),
    ("lamp", None, None, None, None),
    (None, "Tables", "10", "0.90", "-5"),
]


def test_reprices_only_complete_lines_above_cap_without_modifying_tables(
    spark, tmp_path
):
    rows = [
        (*line[:2], *(text and Decimal(text) for text in line[2:]))
        for line in ORDER_LINES
    ]
    data_dir = order_lines(
        tmp_path, "product_id sub_category sales discount profit", *rows
    )
    jobs.build_tables(spark, data_dir, f"{tmp_path}/tables")
    mtimes_before = get_file_mtimes(tmp_path / "tables" / "order_items")

    with stopped_at("discount_cap", after_write=True):
        main(
            [
                "job",
                "discount-cap",
                f"{tmp_path}/tables",
                f"{tmp_path}/out",
                "--cap",
                "0",
            ]
        )
    list_price_row = (
        spark.read.parquet(f"{tmp_path}/out/discount_cap")
        .filter("sub_category = 'Tables'")
        .first()
    )
    assert list_price_row.capped_revenue == pytest.approx(100 + 100 / 0.85)

    expected = [
        ("Tables", 2, 1, 160.0, -25.0, 185.0, 0.0, True),
        ("Sofas", 2, 1, -50.0, -80.0, -85.0, -115.0, False),
        (None, 2, 0, 70.0, None, 70.0, None, False),
    ]
    assert_same_rows(
        jobs.compare_discount_cap(spark, f"{tmp_path}/tables", f"{tmp_path}/out"),
        expected,
    )
    assert get_file_mtimes(tmp_path / "tables" / "order_items") == mtimes_before
    with pytest.raises(ValueError, match="fraction of the list price"):
        jobs.compare_discount_cap(
            spark, f"{tmp_path}/tables", f"{tmp_path}/out", cap=15
        )


def test_unrelated_job_rejects_cap_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="takes no cap"):
        main(["job", "dashboard", str(tmp_path), str(tmp_path), "--cap", "0.2"])
