"""Tests for landing file ingestion, invalid file reporting and exports."""

import csv
import io
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ballotgrid import workspace
from ballotgrid.model import ADMIN_HEADERS, STATION_HEADERS
from ballotgrid.operators.reshape import unpivot_parties, union_wide_tables
from ballotgrid.plans.ingest.count_files import (
    export_contest_csv,
    read_tally_files,
    round_freshness,
    runoff_freshness,
    runoff_from_csv_folders,
)
from ballotgrid.plans.ingest.geometry import geo_layer_ingest
from ballotgrid.plans.ingest.history import history_long
from ballotgrid.sources.landing import read_landing_tables, list_unrecognized_files
from tests.builders import (
    make_file_lines,
    place,
    make_point_page,
    make_six_station_election,
    make_tally_rows,
)
from tests.support import (
    assert_same_rows,
    list_part_files,
    run_reference_sql,
    stored,
    read_table_rows,
    values,
    read_output_lines,
)

ADMIN_CSV_HEADER = ",".join(ADMIN_HEADERS)
ADMIN_ROW_TEMPLATE = '1,Ribera,2,"Villa, Alta",10,Loma,1,Escuela,{},1'


def test_each_tally_file_is_parsed_with_its_own_header(spark, tables, out):
    files = {
        "counts/a/1/dos/alcalde/validos.csv": [
            f"{ADMIN_CSV_HEADER},A,B",
            ADMIN_ROW_TEMPLATE.format(1) + ",1,",
            ADMIN_ROW_TEMPLATE.format("x") + ",1,2",
            "",
        ],
        "counts/b/1/dos/alcalde/validos.csv": [
            f'{ADMIN_CSV_HEADER},B,"C, D "',
            ADMIN_ROW_TEMPLATE.format(2) + ",3.0,s/d",
        ],
    }
    tallies_df = read_tally_files(spark, tables(file_lines=make_file_lines(files)), out)
    expected = [(1, "A", 1), (1, "B", None), (2, "B", 3), (2, "C, D ", None)]
    assert values(tallies_df, "station", "party", "votes") == expected
    rejected_lines = stored(
        out / "count_files/unsound_tally_lines", "line_no", "reason"
    )
    assert rejected_lines == [(3, "bad_code"), (4, "wrong_cell_count")]


def test_invalid_runoff_directories_are_reported(spark, tables, out):
    files = {
        "counts/a/2/dos/gobernador-a/validos.csv": [f"{ADMIN_CSV_HEADER},A"],
        "counts/a/2/rio-ocho/gobernador_a/validos.csv": [ADMIN_CSV_HEADER],
        "counts/a/2/rio-ocho/gobernador_a/participacion.csv": [
            ",".join(STATION_HEADERS)
        ],
    }
    assert (
        runoff_from_csv_folders(
            spark, tables(file_lines=make_file_lines(files)), out
        ).count()
        == 0
    )
    problems = stored(out / "count_files/runoff/problems", "dept", "reason")
    assert problems == [("2", "no_complete_folder"), ("8", "no_party_columns")]


def test_timestamps_are_published_only_when_present(spark, tables, out):
    files = {
        "counts/a/1/dos/timestamp": ["2025-03-09T20:00:00"],
        "counts/a/1/rio-ocho/timestamp": ["2025-03-09 21:00:00"],
        "counts/a/2/dos/timestamp": [" pronto "],
        "counts/a/2/rio-ocho/timestamp": [""],
    }
    data_dir = tables(file_lines=make_file_lines(files))
    round_freshness(spark, data_dir, out)
    published = {
        part.parent.name: part.read_text()[11:16]
        for part in list_part_files(out / "count_files/timestamps")
    }
    assert published == {"dept=2": "20:00", "dept=8": "21:00", "dept=all": "21:00"}
    assert not (out / "count_files/timestamps/round_no=2").exists()
    runoff_freshness(spark, data_dir, out)
    assert read_output_lines(out / "count_files/runoff/timestamps") == ["pronto"]


def test_export_uses_per_race_party_columns_and_overwrites_only_exported_partitions(
    spark, tables, out
):
    export_contest_csv(
        spark,
        tables(**make_six_station_election((1, "alcalde"), (1, "gobernador"))),
        out,
    )
    stations = [
        place(1, "10.2", site_name=' a,"b"\nc '),
        place(2, "10.1", site_name=None),
    ]
    updated_dir = tables(
        turnout=stations,
        tallies=make_tally_rows(stations[0], {'X, "Y" ': 0, "Ñ": None}),
    )
    assert_same_rows(
        export_contest_csv(spark, updated_dir, out),
        run_reference_sql(export_contest_csv, updated_dir),
    )

    def read_csv_rows(dataset: str, contest: str) -> list[dict]:
        parts = list_part_files(out / f"export/{dataset}/round_no=1/contest={contest}")
        return [
            row
            for part in parts
            for row in csv.DictReader(io.StringIO(part.read_text(encoding="utf-8")))
        ]

    assert [row["Z.P."] for row in read_csv_rows("votes", "alcalde")] == [
        "30",
        "20",
        "1",
        "10",
        "0",
        "0",
    ]
    assert list(read_csv_rows("votes", "gobernador")[1].items())[10:] == [
        ('X, "Y" ', "0"),
        ("Ñ", ""),
    ]
    assert list(read_csv_rows("turnout", "gobernador")[0]) == list(STATION_HEADERS)
    for dataset in ("votes", "turnout"):
        assert [
            row["NombreRecinto"] for row in read_csv_rows(dataset, "gobernador")
        ] == ["", ' a,"b"\nc ']


def test_export_preserves_row_order_across_part_files(spark, awkward, configure, out):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 24)
    assert_same_rows(
        export_contest_csv(spark, awkward, out),
        run_reference_sql(export_contest_csv, awkward),
    )
    assert (
        len(list_part_files(out / "export/votes/round_no=1/contest=gobernador/dept=8"))
        > 2
    )


def test_export_derives_races_and_headers_without_extra_scans(
    spark, tables, out, monkeypatch
):
    original_store = workspace._store
    scanned_files = []

    def store_spy(df, **options):
        scanned_files.append(" ".join(df.inputFiles()))
        return original_store(df, **options)

    monkeypatch.setattr(workspace, "_store", store_spy)
    cells_df = export_contest_csv(
        spark, tables(**make_six_station_election((1, "alcalde"))), out
    )
    scanned_files.append(" ".join(cells_df.inputFiles()))
    assert [
        sum(source in files for files in scanned_files)
        for source in ("turnout.parquet", "export/votes")
    ] == [1, 1]


def test_export_writes_headers_for_races_in_either_table_and_skips_null_keys(
    spark, tables, configure, out
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    null_dept = place(1, dept=None)
    no_tallies = place(1, contest="alcalde")
    null_party = place(1, contest="sindico")
    turnout = [
        place(2),
        place(1),
        place(1),
        place(None),
        null_dept,
        no_tallies,
        null_party,
    ]
    tallies = [
        *make_tally_rows(place(1), {"": 1, "A": None, None: 4}) * 2,
        *make_tally_rows(null_dept, {"B": 1}),
        *make_tally_rows(null_party, {None: 1}),
        *make_tally_rows(place(1, contest="concejales"), {"C": 1}),
    ]
    cells_df = export_contest_csv(spark, tables(turnout=turnout, tallies=tallies), out)
    actual = values(
        cells_df, "station", "station_rank", "party", "column_rank", "votes"
    )
    assert actual == [
        (1, 1, "", 1, 2),
        (1, 1, "A", 2, None),
        (2, 2, "", 1, None),
        (2, 2, "A", 2, None),
    ]

    def read_lines(race: str) -> list[str]:
        return read_output_lines(out / f"export/votes/round_no=1/contest={race}")

    assert (
        read_lines("alcalde")
        == read_lines("sindico")
        == [ADMIN_CSV_HEADER, "1,,1,Villa 80101,10,,1,Escuela 10.1,1,"]
    )
    assert read_lines("concejales") == [f"{ADMIN_CSV_HEADER},C"]
    assert read_lines("gobernador/dept=__HIVE_DEFAULT_PARTITION__") == [
        f"{ADMIN_CSV_HEADER},B"
    ]


def test_history_reports_invalid_files_and_overwrites_only_written_partitions(
    spark, awkward, tables, out
):
    def ingest_history(files: dict[int, list[str]]) -> None:
        lines = make_file_lines(
            {
                f"history/a/{subprocess_id}/votos_totales.csv": files[subprocess_id]
                for subprocess_id in files
            }
        )
        history_long(
            spark,
            tables(file_lines=lines, base_docs=read_table_rows(awkward, "base_docs")),
            out,
        )

    ingest_history({1: ["Codigo MESA|A", "01|1"], 3: ["Codigo MESA|A", "01|2"]})
    ingest_history(
        {1: ["Codigo MESA|A", "01|1|1"], 2: ["<html>"], 3: ["Codigo MESA|B", "01|3"]}
    )
    assert stored(out / "history/results", "election_year", "opcion", "conteo") == [
        ("2015", "A", 1),
        ("2021", "B", 3),
    ]
    problems = stored(out / "history/problems", "subprocess_id", "reason")
    assert problems == [(1, "long_line"), (2, "no_place_column"), (5, "missing")]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_history_partition_size_stays_bounded_as_row_count_grows(
    spark, awkward, tables, out, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "ballotgrid.sources.archive._ROWS_PER_TASK", 1_000, raising=False
    )
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    stations = range(800 * spark.sparkContext.defaultParallelism)
    csv_lines = ["Codigo MESA|A|B|C|D", *(f"{station}|1|2|3|4" for station in stations)]
    lines = make_file_lines({"history/a/1/votos_totales.csv": csv_lines})
    history_df = history_long(
        spark,
        tables(file_lines=lines, base_docs=read_table_rows(awkward, "base_docs")),
        out,
    )
    assert (
        history_df.select("mesa", "opcion", "conteo").distinct().count()
        == history_df.count()
        == 4 * len(stations)
    )
    assert (
        max(
            pq.read_metadata(part).num_rows
            for part in list_part_files(out / "history/results")
        )
        < 1_500
    )


def test_history_partition_size_stays_bounded_with_long_names(
    spark, awkward, tables, out, monkeypatch
):
    monkeypatch.setattr("ballotgrid.sources.archive._ROWS_PER_TASK", 1_000)
    stations = range(200 * spark.sparkContext.defaultParallelism)
    long_name = "n" * 1_000
    csv_lines = [
        "Codigo MESA|Nombre MESA|A|B|C|D",
        *(f"{station}|{long_name}|1|2|3|4" for station in stations),
    ]
    lines = make_file_lines({"history/a/1/votos_totales.csv": csv_lines})
    history_df = history_long(
        spark,
        tables(file_lines=lines, base_docs=read_table_rows(awkward, "base_docs")),
        out,
    )
    assert values(history_df.groupBy("mesa_nombre").count()) == [
        (long_name, 4 * len(stations))
    ]
    assert (
        max(
            pq.read_metadata(part).num_rows
            for part in list_part_files(out / "history/results")
        )
        < 500
    )


def test_geo_layer_ingest_writes_geometry_and_overwrites_only_ingested_layers(
    spark, tables, out
):
    pages = [
        make_point_page(1, [(7, 1, [1, 2])], year=2020),
        make_point_page(2, [(7, 1, [3, 4])]),
    ]
    geo_layer_ingest(spark, tables(geo_pages=pages), out)
    updated_pages = [
        make_point_page(3, [(7, 2, [5, 6])]),
        make_point_page(4, []) | {"body": '{"features": ['},
    ]
    assert values(
        geo_layer_ingest(spark, tables(geo_pages=updated_pages), out),
        "page_id",
        "feature_no",
    ) == [(3, 1)]
    layers = stored(out / "geometry/layers", "layer_year", "coordinates")
    assert layers == [("2020", [[[[1, 2]]]]), ("2025", [[[[5, 6]]]])]
    assert stored(out / "geometry/unreadable_pages", "page_id", "reason") == [
        (4, "not_object")
    ]


def test_landing_files_are_read_into_tables(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    text_files = {
        "counts/a b+c/1/timestamp": ["uno", "", "tres"],
        "history/a/1/x.csv": [f"línea {n}" for n in range(900)],
    }
    json_files = {
        "downloads/round_no=1/dept=8/feed_id=3/17.json": ["{", "}"],
        "geo_pages/layer_year=2025/layer_name=recintos/4.json": ["{}"],
        "base_docs/doc_kind=topology/municipios.json": ["{}"],
    }
    for path, lines in (text_files | json_files).items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text("\n".join(lines), encoding="utf-8")

    landing_tables = read_landing_tables(spark, str(tmp_path))
    assert_same_rows(landing_tables["file_lines"], make_file_lines(text_files))
    assert values(landing_tables["downloads"].drop("received_at")) == [
        (17, 3, 1, "8", "{\n}")
    ]
    assert values(landing_tables["geo_pages"]) == [(4, 2025, "recintos", "{}")]
    assert values(landing_tables["base_docs"]) == [("municipios", "topology", "{}")]


def test_landing_skips_unrecognized_files_and_preserves_download_order_after_copy(
    spark, tmp_path
):
    feed_dir = "downloads/round_no=1/dept=8/feed_id=3"
    unrecognized_paths = [
        "downloads/notes.txt",
        f"{feed_dir}/error.html",
        "geo_pages/layer_year=new/layer_name=x/1.json",
    ]
    for age_minutes, path in enumerate(
        [
            f"{feed_dir}/2.json",
            f"{feed_dir}/3.json",
            f"{feed_dir}/1_20250309T023000.json",
            *unrecognized_paths,
        ]
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("{}")
        os.utime(tmp_path / path, (0, 1_800_000_000 - 60 * age_minutes))

    landing_tables = read_landing_tables(spark, str(tmp_path))
    (_, filename_ts), (_, second_ts), (_, third_ts) = values(
        landing_tables["downloads"], "download_id", "received_at"
    )
    assert filename_ts == datetime(2025, 3, 9, 2, 30) and second_ts == third_ts
    assert landing_tables["geo_pages"].count() == 0
    assert values(list_unrecognized_files(spark, str(tmp_path))) == [
        (path,) for path in unrecognized_paths
    ]


def test_wide_tables_with_different_party_columns_are_unioned_and_unpivoted(spark):
    first_df = spark.createDataFrame(
        [(1, 5, 0)], "CodigoMesa long, `A.S.` long, B long"
    )
    second_df = spark.createDataFrame([(7, 2)], "B long, CodigoMesa long")
    non_null_rows = [(1, "A.S.", 0, 5), (1, "B", 1, 0), (2, "B", 1, 7)]
    assert (
        values(
            unpivot_parties(union_wide_tables(first_df, second_df), keep_nulls=False)
        )
        == non_null_rows
    )
    assert set(values(unpivot_parties(union_wide_tables(first_df, second_df)))) == {
        *non_null_rows,
        (2, "A.S.", 0, None),
    }
