"""Data model shared by all jobs: key columns, source headers and published field names.

Polling *stations* roll up to *sites*, then to municipalities, provinces and departments. A *race*
is one contest in one department, in either the first round or the runoff. Votes are stored in long
format, with the party as a column value, because every race has its own set of parties.
"""

FIRST_ROUND = 1
RUNOFF = 2

GOVERNOR = "gobernador"
MAYOR = "alcalde"
COUNCIL = "concejales"

# Folder and sheet names of the governor contest, with the most common spelling first.
GOVERNOR_SLUGS = ("gobernador-a", "gobernador_a")

# Label of the bucket that aggregates minor parties.
OTHERS_PARTY = "otros"

RACE_KEY = ["round_no", "contest", "dept"]
# The most selective column comes first, because Spark sorts fastest on a key's first column.
SITE_KEY = ["locality", "site_no", *RACE_KEY]
STATION_KEY = ["station", *RACE_KEY]
SCOPE_KEY = ["scope", "scope_level", *RACE_KEY]
SNAPSHOT_KEY = [*RACE_KEY, "published_at", "received_at"]

# Source header to column name for a station's location, in the sort order of the source files.
ADMIN_HEADERS = {
    "CodigoProvincia": "province_no",
    "NombreProvincia": "province_name",
    "CodigoSeccion": "section_no",
    "NombreMunicipio": "municipality_name",
    "CodigoLocalidad": "locality",
    "NombreLocalidad": "locality_name",
    "CodigoRecinto": "site_no",
    "NombreRecinto": "site_name",
    "CodigoMesa": "station",
    "NumeroMesa": "station_no",
}

# Source header to column name for a station's ballot counts.
COUNT_HEADERS = {
    "InscritosHabilitados": "registered",
    "VotoValido": "reported_valid",
    "VotoBlanco": "blank_votes",
    "VotoNulo": "null_votes",
    "VotoEmitido": "cast_votes",
    "VotoValidoReal": "real_valid",
    "VotoEmitidoReal": "real_cast",
}

STATION_HEADERS = ADMIN_HEADERS | COUNT_HEADERS
ADMIN_COLUMNS = list(ADMIN_HEADERS.values())
COUNT_COLUMNS = list(COUNT_HEADERS.values())

# Result counts sourced from turnout data. Valid votes are summed from the party votes instead.
TURNOUT_COUNTS = ["blank_votes", "null_votes", "cast_votes", "registered"]
RESULT_COUNTS = ["valid_votes", *TURNOUT_COUNTS]

# Published JSON field to column name for the result counts.
COUNT_FIELDS = {
    "voto_valido": "valid_votes",
    "voto_blanco": "blank_votes",
    "voto_nulo": "null_votes",
    "voto_emitido": "cast_votes",
    "habilitados": "registered",
}

# Published JSON field to column name for site records and per-area contest summaries.
SITE_FIELDS = {
    "municipio": "municipality",
    "recinto": "site_name",
    **COUNT_FIELDS,
    "validos": "valid_rate",
    "ganador": "scope_winner_share",
    "x": "x",
    "y": "y",
}
SUMMARY_FIELDS = {
    "nombre": "winner",
    **COUNT_FIELDS,
    "validos": "valid_rate",
    "ganador": "winner_share",
}

# Names of the area levels in published JSON documents.
LEVEL_NAMES = {
    "municipality": "municipio",
    "province": "provincia",
    "department": "departamento",
}
