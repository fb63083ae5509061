import pytest

from tallyworks.catalog import JOBS, STREAMS, get_all_queries
from tallyworks.cli import main
from tests.support.compare import assert_matches_sql


def test_list_shows_all_queries_jobs_and_streams(capsys):
    main(["list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed >= {*get_all_queries(), *JOBS, *STREAMS}


def test_job_and_stream_write_to_output_dir(spark, awkward_dir, tmp_path):
    main(["job", "product-export", awkward_dir, str(tmp_path)])
    main(["stream", "clean-delays", awkward_dir, str(tmp_path)])
    assert (tmp_path / "products" / "_SUCCESS").exists()
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/delays"), awkward_dir, "stream_incident_clean"
    )


def test_rejects_unknown_query_name():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="tallyworks: .*order_lines.parquet"):
        main(["query", "kpi_monthly", str(tmp_path)])
