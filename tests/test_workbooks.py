"""Test workbook ingestion against a reference implementation and verify its stored output."""

import io
import tracemalloc
import zipfile
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from ballotgrid.model import ADMIN_HEADERS, STATION_HEADERS
from ballotgrid.plans.ingest.workbooks import (
    download_status,
    ingest_workbook_tallies,
    ingest_workbook_turnout,
    results_from_downloads,
    sheet_blocks,
    workbook_cells,
)
from ballotgrid.sources import downloads
from ballotgrid.streaming.downloads import stream_download_ingest
from tests.builders import download, envelope, workbook
from tests.interruptions import run_with_restarts, stopping_at
from tests.support import (
    assert_same_rows,
    rounded_share,
    stored,
    values,
    read_output_lines,
)
from tests.workbook_model import parse_int, opened_downloads, load_latest_sheets

HEADER = ["CodigoMesa", "CodigoProvincia", "A"]


def test_download_status(spark, election, out):
    records = opened_downloads(election)
    columns = ["download_id", "feed_id", "status", "file_bytes", "published_at"]
    expected = [
        {name: row[name] for name in columns} | {"sheets": len(row["sheets"]) or None}
        for row in records
    ]
    assert_same_rows(download_status(spark, election, out), expected)
    rejected = [
        (row["download_id"], row["status"], row["body"])
        for row in records
        if row["status"] != "ok"
    ]
    assert stored(out / "ingest/quarantine", "download_id", "reason", "body") == sorted(
        rejected
    )


def test_workbook_cells(spark, election):
    expected = [
        {
            "download_id": record["download_id"],
            "sheet_no": sheet.number,
            "sheet_name": sheet.name,
        }
        | {
            "row_no": row_no,
            "column_no": column_no,
            "cell_text": text,
            "is_number": is_number,
        }
        for record in opened_downloads(election)
        for sheet in record["sheets"]
        for (row_no, column_no), (text, is_number) in sheet.cells.items()
    ]
    assert_same_rows(workbook_cells(spark, election), expected)


def test_sheet_blocks(spark, election):
    expected = []
    for sheet in (
        sheet for record in opened_downloads(election) for sheet in record["sheets"]
    ):
        seen_parties = set()
        for block_no, block in enumerate(sheet.blocks(), 1):
            expected.append(
                {
                    "download_id": sheet.download["download_id"],
                    "sheet_no": sheet.number,
                    "block_no": block_no,
                }
                | {
                    "header_row": block.header_row,
                    "width": len(block.names),
                    "is_void": block.is_void,
                }
                | {
                    "parties": len(set(block.parties)),
                    "new_parties": len(set(block.parties) - seen_parties),
                }
                | {
                    "station_rows": len(block.stations),
                    "votes": block.total(block.parties),
                }
            )
            seen_parties.update(block.parties)
    assert_same_rows(sheet_blocks(spark, election), expected)


def expected_tallies(folder: str) -> list[dict]:
    rows = []
    for sheet, _ in load_latest_sheets(folder):
        parties = list(
            dict.fromkeys(
                party
                for block in sheet.blocks()
                if not block.is_void
                for party in block.parties
            )
        )
        rows += [
            sheet.identity()
            | {"download_id": sheet.download["download_id"], "row_no": row_no}
            | {
                ADMIN_HEADERS[header]: parse_int(row.get(header))
                for header in ("CodigoMesa", "CodigoLocalidad")
            }
            | {"site_no": parse_int(row.get("CodigoRecinto"))}
            | {
                "party": party,
                "party_ord": parties.index(party),
                "votes": parse_int(row[party]),
            }
            for block in sheet.blocks()
            for row_no, row in block.stations.items()
            for party in block.parties
        ]
    return rows


def test_ingest_workbook_tallies(spark, election):
    assert_same_rows(
        ingest_workbook_tallies(spark, election), expected_tallies(election)
    )


def test_ingest_workbook_turnout(spark, election):
    expected = []
    for sheet, _ in load_latest_sheets(election):
        metadata = sheet.identity() | {
            name: sheet.download[name] for name in ("download_id", "published_at")
        }
        for row_no, cells in (
            station for block in sheet.blocks() for station in block.stations.items()
        ):
            row = metadata | {"row_no": row_no, "site": None, "municipality": None}
            for header, column in STATION_HEADERS.items():
                row[column] = (
                    cells.get(header)
                    if header.startswith("Nombre")
                    else parse_int(cells.get(header))
                )
            if None not in (row["locality"], row["site_no"]):
                row["site"] = "{locality}.{site_no}".format(**row)
            if None not in (row["province_no"], row["section_no"]):
                row["municipality"] = "{dept}{province_no:02}{section_no:02}".format(
                    **row
                )
            expected.append(row)
    assert_same_rows(ingest_workbook_turnout(spark, election), expected)


def test_results_from_downloads(spark, election):
    votes_by_race = defaultdict(Counter)
    timestamps = defaultdict(list)
    for row in expected_tallies(election):
        if row["contest_slug"] == "gobernador-a":
            votes_by_race[row["round_no"], row["dept"]][row["party"]] += (
                row["votes"] or 0
            )
    for sheet, _ in load_latest_sheets(election):
        if sheet.identity()["contest_slug"] == "gobernador-a":
            timestamps[sheet.download["round_no"], sheet.download["dept"]].append(
                sheet.download["published_at"]
            )
    expected = [
        {
            "round_no": round_no,
            "dept": dept,
            "party": party,
            "votes": votes[party],
            "party_rank": rank,
        }
        | {
            "share": rounded_share(votes[party], votes.total()),
            "published_at": max(timestamps[round_no, dept]),
        }
        for (round_no, dept), votes in votes_by_race.items()
        for rank, party in enumerate(
            sorted(sorted(votes), key=votes.get, reverse=True), 1
        )
    ]
    assert_same_rows(results_from_downloads(spark, election), expected)


def expected_feeds(folder: str) -> list[dict]:
    return [
        sheet.identity()
        | {name: sheet.download[name] for name in ("download_id", "published_at")}
        | {
            "versions": version_count,
            "station_rows": sum(len(block.stations) for block in sheet.blocks()),
        }
        | {"valid_votes": sum(block.total(block.parties) for block in sheet.blocks())}
        | {"cast_votes": sum(block.total(["VotoEmitido"]) for block in sheet.blocks())}
        for sheet, version_count in load_latest_sheets(folder)
    ]


def test_stream_download_ingest(spark, sample):
    assert_same_rows(stream_download_ingest(spark, sample), expected_feeds(sample))


def test_stream_download_ingest_handles_out_of_order_input_and_restarts(
    spark, awkward, tmp_path, out
):
    feeds_df = run_with_restarts(
        spark,
        stream_download_ingest,
        awkward,
        "downloads",
        tmp_path,
        out,
        stop_at="/sheets/",
    )
    assert_same_rows(feeds_df, expected_feeds(awkward))
    rejected = [
        (row["download_id"], row["status"])
        for row in opened_downloads(awkward)
        if row["status"] != "ok"
    ]
    assert stored(
        out / "streams/downloads/quarantine", "download_id", "reason"
    ) == sorted(rejected)


def test_header_with_blank_cell_maps_names_to_leading_columns(spark, tables):
    rows = [["Acta"], ["CodigoMesa", "A"], [1, 5], ["CodigoMesa", None, "B"], [2, 7, 9]]
    tallies_df = ingest_workbook_tallies(
        spark, tables(downloads=[download(1, envelope(workbook([("Alcalde", rows)])))])
    )
    assert values(tallies_df, "station", "party", "party_ord", "votes") == [
        (1, "A", 0, 5),
        (2, "B", 1, 7),
    ]


def test_incremental_run_upserts_only_incoming_sheets(spark, tables, out):
    def make_sheet(name: str, votes: int) -> tuple:
        return name, [HEADER, [1, 2, votes], [2, 1, 0]]

    initial = [
        download(
            n,
            envelope(workbook([make_sheet("Alcalde", n), make_sheet("Concejo", n)])),
            feed=n,
        )
        for n in (1, 2)
    ]
    ingest_workbook_tallies(spark, tables(downloads=initial), out)
    revised = workbook(
        [
            make_sheet("Alcalde", 9),
            ("Concejo", [["sin datos"]]),
            ("Otro", [[*HEADER, "A"], [1, 1, 1, 1]]),
        ]
    )
    update_dir = tables(
        downloads=[
            download(3, envelope(revised, fecha="2025-03-10 08:00:00")),
            download(4, "[]", feed=2),
        ]
    )
    with stopping_at("/sheets/"):
        ingest_workbook_tallies(spark, update_dir, out)
    tallies_df = ingest_workbook_tallies(spark, update_dir, out)

    assert values(
        tallies_df.where("station = 1"), "feed_id", "contest_slug", "votes"
    ) == [
        (1, "alcalde", 9),
        (1, "concejo", 1),
        (2, "alcalde", 2),
        (2, "concejo", 2),
    ]
    problems = stored(out / "ingest/problems", "download_id", "sheet_no", "reason")
    assert problems == [
        (3, 2, "no_header"),
        (3, 3, "void_block"),
        (4, None, "not_object"),
    ]
    assert (
        read_output_lines(out / "ingest/timestamps/round_no=1")
        == ["2025-03-10 08:00:00"] * 2
    )
    for part_file in (out / "ingest/stations").glob("data/*/content=rows/**/part-*"):
        provinces = pq.ParquetFile(part_file).read()["province_no"].to_pylist()
        assert provinces == sorted(provinces)


def test_reads_all_rows_of_sheet_exceeding_batch_size(spark, tables):
    rows = [HEADER, *([station, 1, station] for station in range(25_000))]
    blocks_df = sheet_blocks(
        spark, tables(downloads=[download(1, envelope(workbook([("Alcalde", rows)])))])
    )
    assert values(blocks_df, "station_rows", "votes") == [(25_000, sum(range(25_000)))]


def test_incremental_run_writes_only_updated_feed_rows(spark, tables, out):
    def make_download(feed_id: int, votes: int) -> dict:
        return download(
            feed_id + votes,
            envelope(workbook([("Alcalde", [HEADER, [feed_id, 1, votes]])])),
            feed=feed_id,
        )

    ingest_workbook_tallies(
        spark,
        tables(downloads=[make_download(feed_id, 0) for feed_id in range(40)]),
        out,
    )
    tallies_df = ingest_workbook_tallies(
        spark, tables(downloads=[make_download(7, 100)]), out
    )
    assert values(tallies_df, "station", "votes") == [
        (station, 100 * (station == 7)) for station in range(40)
    ]
    assert stored(
        out / "ingest/stations/data/version=0000000002*/content=rows", "station"
    ) == [(7,)]


def test_reads_all_rows_of_max_width_sheet_with_bounded_memory(spark, tables):
    buffer = io.BytesIO()
    narrow_zip = zipfile.ZipFile(
        io.BytesIO(
            workbook(
                [("Alcalde", [HEADER, *([row, None, 1, 5] for row in range(50_000))])]
            )
        )
    )
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as wide_zip:
        for name in narrow_zip.namelist():
            wide_zip.writestr(name, narrow_zip.read(name).replace(b'r="D', b'r="XFD'))

    batch = pa.record_batch({"download_id": [1], "workbook": [buffer.getvalue()]})
    tracemalloc.start()
    row_count = sum(map(len, downloads._parse_workbook_batches(None, [batch])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_count == 50_002 and peak_bytes < 5 * downloads.MAX_BUFFER_BYTES

    folder = tables(downloads=[download(1, envelope(buffer.getvalue()))])
    assert values(sheet_blocks(spark, folder), "station_rows", "votes") == [
        (50_000, 50_000)
    ]
    assert workbook_cells(spark, folder).where("column_no = 16384").count() == 50_000
