"""Input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

from ballotgrid.workspace import create_empty_df, spread

_STATION_FIELDS_DDL = "station bigint, round_no int, contest string, dept string"

SCHEMAS = {
    # Stored results: votes per station and party, and ballot counts per station.
    "tallies": f"{_STATION_FIELDS_DDL}, locality bigint, site_no bigint, party string, party_ord int, votes bigint",
    "turnout": f"""{_STATION_FIELDS_DDL}, province_no bigint, province_name string, section_no bigint,
        municipality_name string, locality bigint, locality_name string, site_no bigint,
        site_name string, station_no bigint, registered bigint, reported_valid bigint,
        blank_votes bigint, null_votes bigint, cast_votes bigint, real_valid bigint, real_cast bigint""",
    # Provisional results: full snapshots, each containing all stations counted so far.
    "live_counts": f"""{_STATION_FIELDS_DDL}, published_at timestamp_ntz, received_at timestamp_ntz,
        province_no bigint, section_no bigint, locality bigint, site_no bigint, registered bigint,
        blank_votes bigint, null_votes bigint, cast_votes bigint,
        party_votes array<struct<party string, votes bigint>>""",
    # Measured site coordinates; a higher `point_id` is a more recent measurement.
    "site_points": "point_id bigint, locality bigint, site_no bigint, x double, y double",
    # Raw landing data.
    "downloads": """download_id bigint, feed_id bigint, round_no int, dept string,
        received_at timestamp_ntz, body string""",
    "file_lines": "file_path string, line_no bigint, line_text string",
    "geo_pages": "page_id bigint, layer_year int, layer_name string, body string",
    "map_bundles": "bundle_id bigint, contest string, sites_json string, shares_json string",
    "base_docs": "doc_name string, doc_kind string, body string",
    # Dimension tables.
    "areas": """area_code string, area_level string, area_name string, slug string,
        finalist_a string, finalist_b string""",
    "contests": "contest string, slug string, alt_slug string, scope_level string, contest_ord int",
    "party_labels": "party string, dept string, party_label string, candidate string, color string, photo string",
}

# Tables whose rows are expensive to parse, with the key used to repartition a small input across all cores.
_DOCUMENT_KEYS = {
    "downloads": "download_id",
    "geo_pages": "page_id",
    "map_bundles": "bundle_id",
}


class Tables:
    """A job's input tables, exposed as attributes named after the keys of `SCHEMAS`.

    Each table is read from `<folder>/<name>.parquet` unless overridden with a DataFrame, which lets
    one job's output be passed as the next job's input.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        unknown_tables = overrides.keys() - SCHEMAS.keys()
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        self._folder = folder and str(folder).rstrip("/")
        self._frames = overrides

    @classmethod
    def of(cls, spark: SparkSession, data: "Data") -> "Tables":
        """Return `data` if it is already a `Tables`; otherwise create one from the folder path."""
        return data if isinstance(data, cls) else cls(spark, data)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden by DataFrames."""
        return Tables(self.spark, self._folder, **(self._frames | overrides))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name in self._frames:
            return self._frames[name]
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._location(name)}/{name}.parquet"
        )
        # Memoize the DataFrame so every pass of a job sees the same files, even while new ones arrive.
        return vars(self).setdefault(
            name, spread(df, _DOCUMENT_KEYS[name]) if name in _DOCUMENT_KEYS else df
        )

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_empty_df(self.spark, SCHEMAS[name])

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream of incoming Parquet files."""
        if name in self._frames:
            if not self._frames[name].isStreaming:
                raise ValueError(f"table {name} was not given as a stream")
            return self._frames[name]
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file source requires a directory or a glob; using a glob also supports single-file tables.
        return reader.parquet(f"{self._location(name)}/{{{name}.parquet}}")

    def _location(self, name: str) -> str:
        if not self._folder:
            raise LookupError(
                f"neither a folder nor a DataFrame was given for table {name}"
            )
        return self._folder


# Job input: either the path of the folder containing the tables, or a `Tables` instance.
Data = str | Tables
