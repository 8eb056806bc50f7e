"""Country-year indicator panels: human development (HDI) and economic (WDI).

Both sources arrive long - one row per area, year and indicator - with
dirty keys and repeated cells.  Cleaning pivots them wide (the first present
value in input order wins), types the cells leniently, normalises area
codes, and either removes incomplete rows or fills gaps by interpolation.
The curated panel joins both one-to-one by area and year, derives ratios
from formulas given as data, and bands HDI.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlcraft.functions.bands import DEFAULT_HDI_BANDS
from etlcraft.functions.envelope import page_metadata, unwrap_api_envelope
from etlcraft.functions.keys import normalize_key, trim_upper_key
from etlcraft.functions.numeric import finite_or_null, lenient_double, lenient_whole
from etlcraft.operators.derive import add_band, derive_formulas
from etlcraft.operators.joins import assert_unique_keys, duplicate_keys, join_null_safe
from etlcraft.operators.profiling import StageCounts, null_profile, value_counts
from etlcraft.operators.projection import drop_incomplete, quoted
from etlcraft.operators.reshape import pivot_first
from etlcraft.operators.windows import dense_rank_within, interpolate_linear
from etlcraft.session import materialize as materialize_df
from etlcraft.session import new_work_location
from etlcraft.sinks.files import write_csv
from etlcraft.sinks.versions import VersionedDataset
from etlcraft.sources.api import fetch_pages
from etlcraft.sources.tables import read_table

log = logging.getLogger(__name__)

# HDI indicator codes and the panel columns they become.
HDI_MEASURES = {"hdi": "HDI_Value", "le": "Life_Expectancy", "mys": "Education_Years"}
# Economic indicator codes and the names the panel uses for them.
WDI_INDICATOR_NAMES = {"NY.GDP.PCAP.CD": "GDP_Per_Capita", "BX.KLT.DINV.CD.WD": "FDI_Net_Inflows"}
# Default derived feature: foreign investment relative to HDI.
DEFAULT_FORMULAS = [{"target_col": "FDI_to_HDI_Ratio", "formula": "FDI_Net_Inflows / HDI_Value"}]

PANEL_KEYS = ["Country_Code", "Country_Name", "Year"]
JOIN_KEYS = ["Country_Code", "Year"]
HDI_COLUMNS = PANEL_KEYS + list(HDI_MEASURES.values())
CURATED_COLUMNS = HDI_COLUMNS + ["FDI_Net_Inflows", "GDP_Per_Capita", "FDI_to_HDI_Ratio", "HDI_Level"]
GAP_STRATEGIES = ("remove", "interpolate")

# Column types of the raw HDI download, as stored in the raw zone.
HDI_RAW_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("countryIsoCode", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("indicatorCode", T.StringType()),
    T.StructField("value", T.StringType()),
])

HDI_CLEAN_SCHEMA = T.StructType([
    T.StructField("Country_Code", T.StringType()),
    T.StructField("Country_Name", T.StringType()),
    T.StructField("Year", T.LongType()),
    T.StructField("HDI_Value", T.DoubleType()),
    T.StructField("Life_Expectancy", T.DoubleType()),
    T.StructField("Education_Years", T.DoubleType()),
])


class UnknownStrategyError(ValueError):
    """A gap strategy other than ``remove`` or ``interpolate``."""


# --- panels -----------------------------------------------------------------

def hdi_panel(hdi_raw: DataFrame, order: Column | None = None) -> DataFrame:
    """Pivoted, typed and code-normalised HDI panel, before incomplete rows are handled.

    A group is (code, name, year) as raw text; its cells are the raw text
    with the smallest ``order`` (default ``line_no``), picked before casting
    so leading junk wins and then becomes null.  Keeps the raw year text in
    ``__year_text`` for ordering.
    """
    wide = pivot_first(hdi_raw, ["countryIsoCode", "country", "year"], "indicatorCode", "value",
                       order if order is not None else F.col("line_no"), names=list(HDI_MEASURES), aliases=HDI_MEASURES)
    return wide.select(
        normalize_key("countryIsoCode").alias("Country_Code"),
        F.col("country").alias("Country_Name"),
        lenient_whole("year").alias("Year"),
        *[lenient_double(m).alias(m) for m in HDI_MEASURES.values()],
        F.col("year").alias("__year_text"),
    )


def wdi_panel(wdi_raw: DataFrame, order: Column | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Pivoted, typed and code-normalised WDI panel with one column per indicator name.

    Indicator names are discovered from the data unless given; NaN counts
    as missing, as it does for the pandas-based source.
    """
    value = F.col("Value")
    present = value.isNotNull() & ~F.isnan(value)
    wide = pivot_first(wdi_raw, ["Country_Code", "Country_Name", "Year"], "Indicator_Name", "Value",
                       order if order is not None else F.col("line_no"), names=names, present=present)
    measures = [c for c in wide.columns if c not in ("Country_Code", "Country_Name", "Year")]
    return wide.select(
        normalize_key("Country_Code").alias("Country_Code"),
        F.col("Country_Name"),
        lenient_whole("Year").alias("Year"),
        *[finite_or_null(quoted(m).cast("double")).alias(m) for m in sorted(measures)],
        F.col("Year").alias("__year_text"),
    )


def public(panel: DataFrame) -> DataFrame:
    """The panel without its internal ordering column."""
    return panel.drop("__year_text")


def fill_gaps(panel: DataFrame, strategy: str = "remove") -> DataFrame:
    """Handle missing cells: ``remove`` drops incomplete rows, ``interpolate`` fills them.

    Interpolation runs within each area code, ordered by year (nulls last),
    then name, then the raw year text.
    """
    if strategy not in GAP_STRATEGIES:
        raise UnknownStrategyError(f"unknown gap strategy {strategy!r}; use one of {GAP_STRATEGIES}")
    measures = [c for c in panel.columns if c not in PANEL_KEYS and c != "__year_text"]
    if strategy == "remove":
        return public(drop_incomplete(panel, ["Country_Code", "Year", *measures]))
    order = [F.col("Year").asc_nulls_last(), F.col("Country_Name").asc_nulls_last(), F.col("__year_text").asc_nulls_last()]
    return public(interpolate_linear(panel, ["Country_Code"], order, measures))


def clean_hdi(hdi_raw: DataFrame, strategy: str = "remove", order: Column | None = None) -> DataFrame:
    """Long raw HDI download to a typed country-year panel."""
    return fill_gaps(hdi_panel(hdi_raw, order), strategy)


def clean_wdi(wdi_raw: DataFrame, strategy: str = "remove", order: Column | None = None,
              names: Sequence[str] | None = None) -> DataFrame:
    """Long raw economic table to a typed country-year panel, one column per indicator."""
    return fill_gaps(wdi_panel(wdi_raw, order, names), strategy)


def join_keys_ready(panel: DataFrame) -> DataFrame:
    """Area codes trimmed at both ends and upper-cased, as the join compares them."""
    return panel.withColumn("Country_Code", trim_upper_key("Country_Code"))


def curate(hdi: DataFrame, wdi: DataFrame, formulas: Iterable[Mapping] = DEFAULT_FORMULAS,
           bands=DEFAULT_HDI_BANDS, materialize: bool = True) -> DataFrame:
    """Join the cleaned panels one-to-one by (code, year), derive features and band HDI.

    Both sides are first proven unique on the key in one separate job (a
    repeat fails the run, even without a partner); the join matches null
    to null.  The HDI side's name is kept.  With ``materialize`` the two
    cleaned panels (country-year tables, small next to their raw inputs)
    are written once to the shared folder, so the check and the join do not both re-run
    the pivots; pass False when the inputs are already stored tables.
    """
    left, right = join_keys_ready(hdi), join_keys_ready(wdi)
    if materialize:
        left, right = materialize_df(left, "hdi-clean"), materialize_df(right, "wdi-clean")
    assert_unique_keys({"hdi": left, "wdi": right}, JOIN_KEYS)
    wdi_measures = [c for c in right.columns if c not in PANEL_KEYS]
    joined = join_null_safe(left, right.select(*JOIN_KEYS, *[quoted(c) for c in wdi_measures]), JOIN_KEYS, "inner")
    joined = joined.select(*[quoted(c) for c in HDI_COLUMNS], *[quoted(c) for c in wdi_measures])
    featured = derive_formulas(joined, formulas)
    return add_band(featured, "HDI_Value", "HDI_Level", bands)


def panel_duplicates(hdi: DataFrame, wdi: DataFrame) -> DataFrame:
    """Join keys that occur more than once in either cleaned panel."""
    parts = []
    for source, df in (("hdi", hdi), ("wdi", wdi)):
        dup = duplicate_keys(join_keys_ready(df).select(*JOIN_KEYS), JOIN_KEYS)
        parts.append(dup.select(F.lit(source).alias("source"), *JOIN_KEYS, "occurrences"))
    return parts[0].unionByName(parts[1])


def unmatched_keys(hdi: DataFrame, wdi: DataFrame) -> DataFrame:
    """Country-years that only one cleaned panel has, and whether the other has the area in another year."""
    keys = [join_keys_ready(df).select(F.lit(source).alias("source"), *JOIN_KEYS) for source, df in (("hdi", hdi), ("wdi", wdi))]
    counted = keys[0].unionByName(keys[1]).groupBy(*JOIN_KEYS).agg(
        F.count_if(F.col("source") == "hdi").alias("h"), F.count_if(F.col("source") == "wdi").alias("w"))
    area = Window.partitionBy("Country_Code")  # at most one row per year
    known = counted.select("*", (F.max("h").over(area) > 0).alias("in_hdi"), (F.max("w").over(area) > 0).alias("in_wdi"))
    only_hdi = F.col("w") == 0
    return known.where((F.col("h") == 0) | only_hdi).select(
        F.when(only_hdi, "hdi").otherwise("wdi").alias("source"), *JOIN_KEYS, F.greatest("h", "w").alias("rows"),
        F.when(only_hdi, F.col("in_wdi")).otherwise(F.col("in_hdi")).alias("area_known"))


def release_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cells (area, year, indicator) whose number differs between two long HDI tables."""
    def cells(raw: DataFrame, name: str) -> DataFrame:
        keyed = raw.select(normalize_key("countryIsoCode").alias("Country_Code"), lenient_whole("year").alias("Year"),
                           F.col("indicatorCode").alias("Indicator_Code"), "line_no", "value")
        return (keyed.dropna(subset=["Country_Code", "Year", "Indicator_Code", "value"]).groupBy(*cell)
                .agg(F.min_by("value", "line_no").alias("value")).select(*cell, lenient_double("value").alias(name)))

    cell = ["Country_Code", "Year", "Indicator_Code"]
    both = cells(old, "Old_Value").join(cells(new, "New_Value"), cell, "full")
    change = F.when(F.col("Old_Value").isNull(), "added").when(F.col("New_Value").isNull(), "removed").otherwise("revised")
    return both.where(~F.col("Old_Value").eqNullSafe(F.col("New_Value"))).withColumn("Change", change)


# --- profiles ---------------------------------------------------------------

def area_code_spellings(hdi_raw: DataFrame, wdi_raw: DataFrame) -> DataFrame:
    """Raw area codes that differ from their normalised form, per source, with row counts."""
    parts = []
    for source, df, col in (("hdi", hdi_raw, "countryIsoCode"), ("wdi", wdi_raw, "Country_Code")):
        counted = df.groupBy(F.col(col).alias("raw_code")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(source).alias("source"), "raw_code", normalize_key("raw_code").alias("normalised_code"), "rows")
                     .where(F.col("raw_code") != F.col("normalised_code")))
    return parts[0].unionByName(parts[1])


def wdi_indicator_inventory(wdi_raw: DataFrame) -> DataFrame:
    """Indicators found in the raw economic table, which decide the pivot's columns."""
    value = F.col("Value")
    return wdi_raw.groupBy("Indicator_Name", "Indicator_Code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNotNull() & ~F.isnan(value)).alias("non_null_values"),
        F.count_distinct(normalize_key("Country_Code")).alias("areas"),
        F.min("Year").alias("min_year"),
        F.max("Year").alias("max_year"),
    )


def panel_key_profile(hdi_raw: DataFrame, wdi_raw: DataFrame) -> DataFrame:
    """Rows, distinct areas and indicators, and year range of each raw source."""
    parts = []
    for source, df, code, indicator, year in (("hdi", hdi_raw, "countryIsoCode", "indicatorCode", "year"),
                                              ("wdi", wdi_raw, "Country_Code", "Indicator_Name", "Year")):
        y = lenient_whole(year)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(normalize_key(code)).alias("areas"),
            F.count_distinct(indicator).alias("indicators"),
            F.min(y).alias("min_year"),
            F.max(y).alias("max_year"),
        ).select(F.lit(source).alias("source"), "*"))
    return parts[0].unionByName(parts[1])


# --- reports over the curated panel -------------------------------------------

def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson coefficient; null with fewer than two pairs or a constant side."""
    r = finite_or_null(F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)))
    # Rounding can push a perfect correlation just past 1; clamp it, but keep
    # null as null (least and greatest skip nulls).
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation(curated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pair count and Pearson coefficient of HDI against foreign investment."""
    both = F.col("HDI_Value").isNotNull() & F.col("FDI_Net_Inflows").isNotNull()
    h = F.when(both, F.col("HDI_Value"))
    f = F.when(both, F.col("FDI_Net_Inflows"))
    aggs = [F.count_if(both).alias("pairs"), pearson(h, f).alias("pearson")]
    return curated.groupBy(*by).agg(*aggs) if by else curated.agg(*aggs)


def trend(curated: DataFrame, country: str | None = None) -> DataFrame:
    """HDI and investment by year for one area; the smallest code when none is named.

    The chosen code is found by an aggregation and joined back, so no value
    passes through the driver.
    """
    if country is not None:
        chosen = curated.where(F.col("Country_Code") == F.lit(country))
    else:
        first = curated.agg(F.min("Country_Code").alias("__code"))
        chosen = curated.join(first, F.col("Country_Code") == F.col("__code"), "inner")
    return chosen.select("Year", "HDI_Value", "FDI_Net_Inflows").orderBy("Year")


def detail(curated: DataFrame, first_year: int, last_year: int, countries: Sequence[str] | None = None) -> DataFrame:
    """Detail rows of the curated panel within a year range (and optional names)."""
    rows = curated.where(F.col("Year").between(first_year, last_year))
    if countries:
        rows = rows.where(F.col("Country_Name").isin(list(countries)))
    return rows.select("Country_Code", "Country_Name", "Year", "HDI_Value", "FDI_Net_Inflows", "HDI_Level")


# --- indicator API responses ------------------------------------------------------

def allowlist(hdi_raw: DataFrame) -> DataFrame:
    """Distinct normalised area codes of the HDI source: the areas to request and keep."""
    return hdi_raw.select(normalize_key("countryIsoCode").alias("code")).where(F.col("code").isNotNull()).distinct()


def request_plan(codes: DataFrame, indicator_codes: Sequence[str], base_url: str, chunk_size: int = 25,
                 per_page: int = 5000) -> DataFrame:
    """One API request per indicator and chunk of sorted area codes.

    Codes are numbered in sorted order without gathering them in one task,
    cut into consecutive chunks, and each chunk's codes are joined with ";".
    """
    numbered = dense_rank_within(codes.select("code"), [], [("code", True)], "__n")
    chunked = numbered.withColumn("chunk_no", ((F.col("__n") - 1) / chunk_size).cast("int") + 1)
    chunks = chunked.groupBy("chunk_no").agg(F.array_join(F.array_sort(F.collect_list("code")), ";").alias("__codes"),
                                             F.count(F.lit(1)).cast("int").alias("codes"))
    indicators = F.explode(F.array(*[F.lit(c) for c in indicator_codes])).alias("indicator_code")
    url = F.concat(F.lit(base_url.rstrip("/") + "/country/"), F.col("__codes"), F.lit("/indicator/"), F.col("indicator_code"),
                   F.lit(f"?format=json&per_page={per_page}&page=1"))
    return chunks.select(indicators, "chunk_no", "codes", "__codes").select("indicator_code", "chunk_no", "codes", url.alias("request_url"))


class MissingPageError(ValueError):
    """A request's recorded pages are fewer than its metadata announces."""


def assert_every_page(responses: DataFrame) -> None:
    """Raise when a request lacks one of the pages that its metadata counts.

    Pages of a request share its address apart from the page number.  Bodies
    without metadata, such as error objects, announce nothing.
    """
    request = F.regexp_replace("request_url", r"([?&])page=\d+", "$1").alias("request")
    pages = responses.where(F.col("request_url").isNotNull()).select(request, page_metadata("body").alias("m"))
    counted = pages.where(F.col("m.pages") > 0).groupBy("request").agg(F.count_distinct("m.page").alias("found"), F.max("m.pages").alias("announced"))
    short = counted.where(F.col("found") < F.col("announced")).limit(5).collect()
    if short:
        raise MissingPageError("; ".join(f"{r['found']} of {r['announced']} pages of {r['request']}" for r in short))


def parse_indicator_responses(responses: DataFrame, allowed_codes: DataFrame | None = None,
                              names: Mapping[str, str] = WDI_INDICATOR_NAMES) -> DataFrame:
    """Recorded API pages to the long raw economic table.

    A page fetched twice (same request URL) counts once: the earliest
    response id is kept through a join on the small table of kept ids, so
    the large bodies are not shuffled to deduplicate them.  Records with a
    null value are skipped, the indicator is named from the request, and
    only allowlisted area codes are kept.  ``response_id`` and
    ``record_no`` carry the input order.
    """
    keep = responses.groupBy("request_url").agg(F.min("response_id").alias("response_id")).select("response_id")
    pages = responses.join(keep, "response_id", "left_semi")
    name_map = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    records = pages.select("response_id", "indicator_code",
                           F.posexplode(unwrap_api_envelope("body")).alias("record_no", "r"))
    long = records.where(F.col("r.value").isNotNull()).select(
        F.col("r.countryiso3code").alias("Country_Code"),
        F.col("r.country.value").alias("Country_Name"),
        F.col("r.date").alias("Year"),
        F.col("r.indicator.id").alias("Indicator_Code"),
        name_map[F.col("indicator_code")].alias("Indicator_Name"),
        F.col("r.value").cast("double").alias("Value"),
        "response_id",
        F.col("record_no").cast("bigint").alias("record_no"),
    ).where(F.col("Indicator_Name").isNotNull())
    if allowed_codes is not None:
        long = long.join(allowed_codes.select(F.col("code").alias("Country_Code")).distinct(), "Country_Code", "left_semi")
    return long


def parse_hdi_response(responses: DataFrame, order_column: str = "response_id", body_column: str = "body") -> DataFrame:
    """HDI API bodies (a bare JSON array of records) to the long raw HDI table, as text.

    ``line_no`` numbers the records 1, 2, ... by response order and position
    in the body - without gathering them in one task - so the first value of
    a repeated cell can still be told apart.  Any other body shape gives no
    records.
    """
    record = T.StructType([T.StructField(c, T.StringType()) for c in ("countryIsoCode", "country", "year", "indicatorCode", "value")])
    body = F.col(body_column)
    records = F.when(F.ltrim(body).startswith("["), F.from_json(body, T.ArrayType(record), {"primitivesAsString": "true"}))
    exploded = responses.select(F.col(order_column).alias("__response"), F.posexplode(records).alias("__pos", "r"))
    flat = exploded.select("__response", "__pos", "r.*")
    numbered = dense_rank_within(flat, [], [("__response", True), ("__pos", True)], "line_no")
    return numbered.select(F.col("line_no").cast("bigint").alias("line_no"), *HDI_RAW_SCHEMA.fieldNames()[1:])


def requested_areas(requests: DataFrame) -> DataFrame:
    """The distinct area codes that the addresses of ``requests`` ask for."""
    codes = F.split(F.regexp_extract("request_url", "/country/([^/?]+)", 1), ";")
    return requests.select(F.explode(codes).alias("code")).where("code <> ''").distinct()


def fetch_responses(requests: DataFrame, location: str, transport=None) -> DataFrame:
    """Fetch every page of ``requests`` and store the bodies at ``location`` before anything parses them.

    ``requests`` has request_url and indicator_code.  Returns the stored
    responses: response_id, request_url (the page's own), indicator_code, page,
    fetched_at and body.  Response ids keep the order of requests and pages.
    """
    pages = fetch_pages(requests, transport=transport)
    codes = requests.groupBy("request_url").agg(F.min("indicator_code").alias("indicator_code"))
    response_id = F.shiftleft("request_no", 32) + F.col("page")
    stored = VersionedDataset(requests.sparkSession, location)
    stored.replace(pages.join(codes, "request_url").select(response_id.alias("response_id"), F.col("page_url").alias("request_url"),
                                                           "indicator_code", "page", "fetched_at", "body"))
    return stored.read()


def ingest_responses(responses: DataFrame, areas: DataFrame, location: str) -> DataFrame:
    """Parse stored responses and publish the long raw economic table at ``location``; returns what it holds.

    Only records of ``areas`` (code) are kept.  A request with a missing page
    fails the job.  Nothing is written when no record parses.
    """
    assert_every_page(responses)
    return publish_zone(parse_indicator_responses(responses, areas), location)


WDI_LONG_COLUMNS = ["Country_Code", "Country_Name", "Year", "Indicator_Code", "Indicator_Name", "Value"]


# --- jobs over stored tables -------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "hdi_raw"), read_table(spark, tables_dir, "wdi_raw")


def _zone(spark: SparkSession, lake: str | None, name: str) -> str:
    return f"{lake or new_work_location(spark, 'lake')}/{name}"


def publish_zone(df: DataFrame, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Replace a zone's dataset with ``df`` (unless empty) and return what the zone holds."""
    zone = VersionedDataset(df.sparkSession, location)
    if not zone.replace(df, skip_empty=True):
        log.warning("nothing to publish to %s; the zone is left as it was", location)
    return zone.read(schema or df.schema)


def land_hdi(download: DataFrame, location: str) -> DataFrame:
    """Publish the HDI download as CSV to the raw zone (unless empty) and read what the zone holds."""
    zone = VersionedDataset(download.sparkSession, location, "csv")
    zone.replace(download.select(*HDI_RAW_SCHEMA.fieldNames()), skip_empty=True)
    return zone.read(HDI_RAW_SCHEMA)


class ResponseShapeError(ValueError):
    """A recorded HDI body is not a JSON array."""


def ingest_hdi_responses(responses: DataFrame, location: str) -> DataFrame:
    """Recorded HDI bodies to the long raw table, published as CSV at ``location``.

    Of repeated recordings of an address the first counts.  A body that is not
    a JSON array fails the job and leaves the previous table in place.
    """
    first = responses.groupBy("request_url").agg(F.min("response_id").alias("response_id")).select("response_id")
    kept = responses.join(first, "response_id", "left_semi")
    is_array = F.ltrim("body").startswith("[") & F.try_parse_json("body").isNotNull()
    odd = kept.where(~F.coalesce(is_array, F.lit(False))).select("request_url").limit(1).collect()
    if odd:
        raise ResponseShapeError(f"the response of {odd[0][0]} is not a JSON array")
    return land_hdi(parse_hdi_response(kept), location)


def hdi_ingest(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The long raw HDI table from recorded responses, as the raw zone holds it."""
    return ingest_hdi_responses(read_table(spark, tables_dir, "hdi_responses"), _zone(spark, lake, "raw/hdi"))


def hdi_release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the recorded responses change against the stored raw HDI table."""
    return release_changes(_raw(spark, tables_dir)[0], hdi_ingest(spark, tables_dir))


def panel_unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-years that the curated panel loses because one cleaned panel lacks them."""
    hdi_raw, wdi_raw = _raw(spark, tables_dir)
    return unmatched_keys(clean_hdi(hdi_raw), clean_wdi(wdi_raw))


def hdi_clean(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The download as CSV in the raw zone, and from there the typed, complete panel in the cleaned zone."""
    root = lake or new_work_location(spark, "lake")
    hdi = land_hdi(_raw(spark, tables_dir)[0], f"{root}/raw/hdi")
    return publish_zone(clean_hdi(hdi, "remove"), f"{root}/cleaned/hdi")


def hdi_clean_interpolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The HDI panel with gaps filled by interpolation within each area."""
    return clean_hdi(_raw(spark, tables_dir)[0], "interpolate")


def wdi_clean(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The typed, complete economic panel, one column per indicator, published to the cleaned zone."""
    return publish_zone(clean_wdi(_raw(spark, tables_dir)[1], "remove"), _zone(spark, lake, "cleaned/wdi"))


def wdi_clean_interpolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The economic panel with gaps filled by interpolation within each area."""
    return clean_wdi(_raw(spark, tables_dir)[1], "interpolate")


def curated_panel(spark: SparkSession, tables_dir: str, strategy: str = "remove") -> DataFrame:
    """Cleaned HDI joined one-to-one to the economic panel, with ratio and band (not stored)."""
    hdi_raw, wdi_raw = _raw(spark, tables_dir)
    return curate(clean_hdi(hdi_raw, strategy), clean_wdi(wdi_raw, strategy))


def indicators_curated(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The curated panel, published to the curated zone (replacing its previous contents)."""
    return publish_zone(curated_panel(spark, tables_dir), _zone(spark, lake, "curated"))


def indicators_curated_interpolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated panel built from the interpolated cleaned panels."""
    return curated_panel(spark, tables_dir, "interpolate")


def panel_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    hdi_raw, wdi_raw = _raw(spark, tables_dir)
    return panel_duplicates(clean_hdi(hdi_raw), clean_wdi(wdi_raw))


def area_code_spellings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_code_spellings(*_raw(spark, tables_dir))


def wdi_indicator_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wdi_indicator_inventory(_raw(spark, tables_dir)[1])


def panel_key_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_key_profile(*_raw(spark, tables_dir))


def hdi_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the pivoted HDI panel, before incomplete rows are removed."""
    return null_profile(public(hdi_panel(_raw(spark, tables_dir)[0])))


def wdi_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per column of the pivoted economic panel, before incomplete rows are removed."""
    return null_profile(public(wdi_panel(_raw(spark, tables_dir)[1])))


def indicators_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts into and out of every stage of the indicator chain, taken while the stages are written."""
    hdi_raw, wdi_raw = _raw(spark, tables_dir)
    seen = StageCounts(spark)
    hdi_p = materialize_df(seen.count("hdi_pivoted", hdi_panel(seen.count("hdi_raw", hdi_raw))), "hdi-panel")
    hdi_c = materialize_df(seen.count("hdi_clean", fill_gaps(hdi_p)), "hdi-clean")
    wdi_p = materialize_df(seen.count("wdi_pivoted", wdi_panel(seen.count("wdi_raw", wdi_raw))), "wdi-panel")
    wdi_c = materialize_df(seen.count("wdi_clean", fill_gaps(wdi_p)), "wdi-clean")
    curated = seen.count("curated", curate(hdi_c, wdi_c, materialize=False))
    materialize_df(seen.count("curated_null_ratio", curated, F.col("FDI_to_HDI_Ratio").isNull()), "curated")
    return seen.report()


def hdi_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated country-years per HDI band, most frequent first."""
    return value_counts(curated_panel(spark, tables_dir), "HDI_Level", "rows")


def hdi_level_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated countries per HDI band and year."""
    return curated_panel(spark, tables_dir).groupBy("Year", "HDI_Level").agg(F.count(F.lit(1)).alias("rows"))


def report_trend(spark: SparkSession, tables_dir: str, country: str | None = None) -> DataFrame:
    return trend(curated_panel(spark, tables_dir), country)


def report_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation(curated_panel(spark, tables_dir))


def report_correlation_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation(curated_panel(spark, tables_dir), ["Year"])


def report_detail(spark: SparkSession, tables_dir: str, first_year: int = 2000, last_year: int = 2010,
                  export_to: str | None = None) -> DataFrame:
    """Curated rows within the year range, also exported as a BOM-marked CSV."""
    rows = detail(curated_panel(spark, tables_dir), first_year, last_year)
    target = export_to or f"{new_work_location(spark, 'exports')}/report_detail"
    write_csv(rows, target, bom=True)
    return rows


# Formulas of the feature job, in the order they are applied.  The last one
# names a column that does not exist and therefore yields a null column.
FEATURE_FORMULAS = [
    {"target_col": "GDP_to_HDI", "formula": "GDP_Per_Capita / HDI_Value"},
    {"target_col": "FDI_Share", "formula": "FDI_Net_Inflows / GDP_Per_Capita"},
    {"target_col": "FDI_Share_Pct", "formula": "FDI_Share * 100"},
    {"target_col": "Schooling_Gap", "formula": "15 - Education_Years"},
    {"target_col": "Broken", "formula": "Missing_Column * 2"},
]


def indicator_formula_features(spark: SparkSession, tables_dir: str, formulas: Sequence[Mapping] = FEATURE_FORMULAS) -> DataFrame:
    """Derived feature columns on the curated panel from formulas given as data."""
    featured = derive_formulas(curated_panel(spark, tables_dir), formulas)
    targets = [f["target_col"] for f in formulas if f.get("target_col") and f.get("formula")]
    return featured.select("Country_Code", "Year", *targets)


def wdi_request_plan(spark: SparkSession, tables_dir: str, base_url: str = "https://indicators.example.org/v2") -> DataFrame:
    """API requests for the allowlisted areas: one per indicator and chunk of 25 codes."""
    return request_plan(allowlist(_raw(spark, tables_dir)[0]), list(WDI_INDICATOR_NAMES), base_url)


def indicators_ingest_wdi(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Recorded indicator responses to the long raw economic table in the raw zone."""
    responses, hdi_raw = read_table(spark, tables_dir, "wdi_responses"), read_table(spark, tables_dir, "hdi_raw")
    return ingest_responses(responses, allowlist(hdi_raw), _zone(spark, lake, "raw/wdi")).select(*WDI_LONG_COLUMNS)


def cleaned_panel_csv_roundtrip(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Publish the cleaned HDI panel as header CSV to a zone and read it back typed."""
    panel = clean_hdi(_raw(spark, tables_dir)[0], "remove")
    target = VersionedDataset(spark, f"{zone or new_work_location(spark, 'lake')}/cleaned/hdi_csv", "csv")
    target.replace(panel, skip_empty=True)
    return target.read(HDI_CLEAN_SCHEMA)


def indicators_refresh(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The scheduled chain end to end, publishing the raw, cleaned and curated zones.

    Raw: parsed economic responses (Parquet) and the HDI download (CSV).
    Cleaned: both panels, read back from the raw zone.  Curated: the joined,
    derived and banded panel.  Each stage replaces its own output in one step,
    so a failing stage leaves the previous data readable; empty results are
    not written; repeated join keys fail the run.
    """
    root = lake or new_work_location(spark, "lake")
    zones = {k: f"{root}/{k}" for k in ("raw/wdi", "raw/hdi", "cleaned/wdi", "cleaned/hdi", "curated")}
    download = read_table(spark, tables_dir, "hdi_raw")
    responses = read_table(spark, tables_dir, "wdi_responses")

    wdi = ingest_responses(responses, allowlist(download), zones["raw/wdi"])
    hdi = land_hdi(download, zones["raw/hdi"])

    hdi_c = publish_zone(clean_hdi(hdi), zones["cleaned/hdi"])
    wdi_c = publish_zone(clean_wdi(wdi, order=F.struct("response_id", "record_no")), zones["cleaned/wdi"])
    return publish_zone(curate(hdi_c, wdi_c, materialize=False), zones["curated"])


def reband_in_place(spark: SparkSession, location: str, rules, value_column: str = "HDI_Value",
                    target: str = "HDI_Level") -> DataFrame:
    """Re-band a stored panel with new rules and replace the very dataset it reads.

    The new version becomes the stored one in one step, once it is complete.
    Returns the dataset read back.
    """
    stored = VersionedDataset(spark, location)
    version = stored.latest()
    current = stored.read(version=version)
    stored.replace(add_band(current, value_column, target, rules).select(*[quoted(c) for c in current.columns]), derived_from=version)
    return stored.read()


# --- expected results as SQL (DuckDB) -------------------------------------------------

# Whitespace of any kind, for the DuckDB (RE2) form of the key normaliser.
_SQL_SPACE = r"[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]"
_SQL_DECIMAL = r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"


def _sql_norm(c: str) -> str:
    return f"regexp_replace(upper({c}), '{_SQL_SPACE}+', '', 'g')"


def _sql_trim_upper(c: str) -> str:
    return f"upper(regexp_replace({c}, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g'))"


def _sql_double(c: str) -> str:
    d = f"(CASE WHEN regexp_full_match({c}, '{_SQL_DECIMAL}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({d}) THEN {d} END)"


def _sql_whole(c: str) -> str:
    d = _sql_double(c)
    return f"(CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END)"


_HDI_PANEL_SQL = f"""
hdi_piv AS (
  SELECT countryIsoCode, country, year,
         arg_min(value, line_no) FILTER (WHERE indicatorCode = 'hdi' AND value IS NOT NULL) AS hdi,
         arg_min(value, line_no) FILTER (WHERE indicatorCode = 'le' AND value IS NOT NULL) AS le,
         arg_min(value, line_no) FILTER (WHERE indicatorCode = 'mys' AND value IS NOT NULL) AS mys
  FROM hdi_raw WHERE countryIsoCode IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(value) > 0),
hdi_panel AS (
  SELECT {_sql_norm('countryIsoCode')} AS Country_Code, country AS Country_Name, {_sql_whole('year')} AS Year,
         {_sql_double('hdi')} AS HDI_Value, {_sql_double('le')} AS Life_Expectancy, {_sql_double('mys')} AS Education_Years,
         year AS year_text
  FROM hdi_piv),
hdi_clean AS (
  SELECT Country_Code, Country_Name, Year, HDI_Value, Life_Expectancy, Education_Years FROM hdi_panel
  WHERE Country_Code IS NOT NULL AND Year IS NOT NULL AND HDI_Value IS NOT NULL
    AND Life_Expectancy IS NOT NULL AND Education_Years IS NOT NULL)"""

_WDI_PANEL_SQL = f"""
wdi_piv AS (
  SELECT Country_Code, Country_Name, Year,
         arg_min(Value, line_no) FILTER (WHERE Indicator_Name = 'FDI_Net_Inflows' AND Value IS NOT NULL AND NOT isnan(Value)) AS FDI_Net_Inflows,
         arg_min(Value, line_no) FILTER (WHERE Indicator_Name = 'GDP_Per_Capita' AND Value IS NOT NULL AND NOT isnan(Value)) AS GDP_Per_Capita
  FROM wdi_raw WHERE Country_Code IS NOT NULL AND Country_Name IS NOT NULL AND Year IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE Value IS NOT NULL AND NOT isnan(Value)) > 0),
wdi_panel AS (
  SELECT {_sql_norm('Country_Code')} AS Country_Code, Country_Name, {_sql_whole('Year')} AS Year,
         FDI_Net_Inflows, GDP_Per_Capita, Year AS year_text
  FROM wdi_piv),
wdi_clean AS (
  SELECT Country_Code, Country_Name, Year, FDI_Net_Inflows, GDP_Per_Capita FROM wdi_panel
  WHERE Country_Code IS NOT NULL AND Year IS NOT NULL AND FDI_Net_Inflows IS NOT NULL AND GDP_Per_Capita IS NOT NULL)"""


def _sql_interpolated(panel: str, name: str, keys: list[str], measures: list[str]) -> str:
    neighbours, filled = [], []
    for i, m in enumerate(measures):
        at = f"CASE WHEN {m} IS NOT NULL THEN p END"
        neighbours.append(f"last_value({m} IGNORE NULLS) OVER wf AS pv{i}, last_value({at} IGNORE NULLS) OVER wf AS pp{i}, "
                          f"first_value({m} IGNORE NULLS) OVER wb AS nv{i}, first_value({at} IGNORE NULLS) OVER wb AS np{i}")
        filled.append(f"coalesce({m}, CASE WHEN pv{i} IS NOT NULL AND nv{i} IS NOT NULL "
                      f"THEN pv{i} + (nv{i} - pv{i}) / (np{i} - pp{i}) * (p - pp{i}) END, pv{i}, nv{i}) AS {m}")
    return f"""
{name}_pos AS (
  SELECT *, row_number() OVER (PARTITION BY Country_Code
                               ORDER BY Year ASC NULLS LAST, Country_Name ASC NULLS LAST, year_text ASC NULLS LAST) AS p
  FROM {panel}),
{name}_nb AS (
  SELECT *, {", ".join(neighbours)}
  FROM {name}_pos
  WINDOW wf AS (PARTITION BY Country_Code ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY Country_Code ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
{name} AS (SELECT {", ".join(keys)}, {", ".join(filled)} FROM {name}_nb)"""


_HDI_MEASURE_COLUMNS = ["HDI_Value", "Life_Expectancy", "Education_Years"]
_WDI_MEASURE_COLUMNS = ["FDI_Net_Inflows", "GDP_Per_Capita"]
_HDI_INTERP_SQL = _sql_interpolated("hdi_panel", "hdi_interp", PANEL_KEYS, _HDI_MEASURE_COLUMNS)
_WDI_INTERP_SQL = _sql_interpolated("wdi_panel", "wdi_interp", PANEL_KEYS, _WDI_MEASURE_COLUMNS)


def _sql_curated(hdi: str, wdi: str) -> str:
    ratio = "FDI_Net_Inflows / HDI_Value"
    return f"""
curated AS (
  SELECT *, CASE WHEN HDI_Value <> 0 AND isfinite({ratio}) THEN {ratio} END AS FDI_to_HDI_Ratio,
         CASE WHEN HDI_Value < 0.55 THEN 'Low' WHEN HDI_Value < 0.70 THEN 'Medium' WHEN HDI_Value < 0.80 THEN 'High'
              WHEN HDI_Value < 1.01 THEN 'Very High' ELSE 'Unknown' END AS HDI_Level
  FROM (SELECT {_sql_trim_upper('h.Country_Code')} AS Country_Code, h.Country_Name, h.Year, h.HDI_Value, h.Life_Expectancy,
               h.Education_Years, w.FDI_Net_Inflows, w.GDP_Per_Capita
        FROM {hdi} h JOIN {wdi} w
          ON {_sql_trim_upper('h.Country_Code')} IS NOT DISTINCT FROM {_sql_trim_upper('w.Country_Code')}
         AND h.Year IS NOT DISTINCT FROM w.Year))"""


_CURATED_WITH = f"WITH {_HDI_PANEL_SQL},{_WDI_PANEL_SQL},{_sql_curated('hdi_clean', 'wdi_clean')}"

HDI_CLEAN_SQL = f"WITH {_HDI_PANEL_SQL} SELECT * FROM hdi_clean"
WDI_CLEAN_SQL = f"WITH {_WDI_PANEL_SQL} SELECT * FROM wdi_clean"
HDI_CLEAN_INTERPOLATED_SQL = f"WITH {_HDI_PANEL_SQL},{_HDI_INTERP_SQL} SELECT * FROM hdi_interp"
WDI_CLEAN_INTERPOLATED_SQL = f"WITH {_WDI_PANEL_SQL},{_WDI_INTERP_SQL} SELECT * FROM wdi_interp"
INDICATORS_CURATED_SQL = f"{_CURATED_WITH} SELECT * FROM curated"
INDICATORS_CURATED_INTERPOLATED_SQL = (f"WITH {_HDI_PANEL_SQL},{_WDI_PANEL_SQL},{_HDI_INTERP_SQL},{_WDI_INTERP_SQL},"
                                       f"{_sql_curated('hdi_interp', 'wdi_interp')} SELECT * FROM curated")
CLEANED_PANEL_CSV_ROUNDTRIP_SQL = HDI_CLEAN_SQL


def _sql_null_profile(panel: str, columns: list[str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in columns)
    rows = " UNION ALL ".join(f"SELECT '{c}' AS column_name, n_{c} AS null_count, r AS row_count FROM c" for c in columns)
    total = " + ".join(f"n_{c}" for c in columns)
    return f", c AS (SELECT count(*) AS r, {counts} FROM {panel}) {rows} UNION ALL SELECT 'total', {total}, r FROM c"


HDI_NULL_PROFILE_SQL = f"WITH {_HDI_PANEL_SQL}" + _sql_null_profile("hdi_panel", HDI_COLUMNS)
WDI_NULL_PROFILE_SQL = f"WITH {_WDI_PANEL_SQL}" + _sql_null_profile("wdi_panel", PANEL_KEYS + _WDI_MEASURE_COLUMNS)

PANEL_KEY_UNIQUENESS_SQL = f"""WITH {_HDI_PANEL_SQL},{_WDI_PANEL_SQL}
SELECT 'hdi' AS source, {_sql_trim_upper('Country_Code')} AS Country_Code, Year, count(*) AS occurrences
FROM hdi_clean GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'wdi', {_sql_trim_upper('Country_Code')}, Year, count(*) FROM wdi_clean GROUP BY 2, 3 HAVING count(*) > 1
"""

AREA_CODE_SPELLINGS_SQL = f"""
SELECT 'hdi' AS source, countryIsoCode AS raw_code, {_sql_norm('countryIsoCode')} AS normalised_code, count(*) AS rows
FROM hdi_raw GROUP BY countryIsoCode HAVING countryIsoCode <> {_sql_norm('countryIsoCode')}
UNION ALL
SELECT 'wdi', Country_Code, {_sql_norm('Country_Code')}, count(*)
FROM wdi_raw GROUP BY Country_Code HAVING Country_Code <> {_sql_norm('Country_Code')}
"""

WDI_INDICATOR_INVENTORY_SQL = f"""
SELECT Indicator_Name, Indicator_Code, count(*) AS rows,
       count(*) FILTER (WHERE Value IS NOT NULL AND NOT isnan(Value)) AS non_null_values,
       count(DISTINCT {_sql_norm('Country_Code')}) AS areas, min(Year) AS min_year, max(Year) AS max_year
FROM wdi_raw GROUP BY 1, 2
"""

PANEL_KEY_PROFILE_SQL = f"""
SELECT 'hdi' AS source, count(*) AS rows, count(DISTINCT {_sql_norm('countryIsoCode')}) AS areas,
       count(DISTINCT indicatorCode) AS indicators, min({_sql_whole('year')}) AS min_year, max({_sql_whole('year')}) AS max_year
FROM hdi_raw
UNION ALL
SELECT 'wdi', count(*), count(DISTINCT {_sql_norm('Country_Code')}), count(DISTINCT Indicator_Name),
       min({_sql_whole('Year')}), max({_sql_whole('Year')})
FROM wdi_raw
"""

INDICATORS_ROW_RECONCILIATION_SQL = f"""{_CURATED_WITH}
SELECT 'hdi_raw' AS stage, (SELECT count(*) FROM hdi_raw) AS rows
UNION ALL SELECT 'hdi_pivoted', (SELECT count(*) FROM hdi_panel)
UNION ALL SELECT 'hdi_clean', (SELECT count(*) FROM hdi_clean)
UNION ALL SELECT 'wdi_raw', (SELECT count(*) FROM wdi_raw)
UNION ALL SELECT 'wdi_pivoted', (SELECT count(*) FROM wdi_panel)
UNION ALL SELECT 'wdi_clean', (SELECT count(*) FROM wdi_clean)
UNION ALL SELECT 'curated', (SELECT count(*) FROM curated)
UNION ALL SELECT 'curated_null_ratio', (SELECT count(*) FROM curated WHERE FDI_to_HDI_Ratio IS NULL)
"""

HDI_LEVEL_COUNTS_SQL = f"{_CURATED_WITH} SELECT HDI_Level, count(*) AS rows FROM curated GROUP BY 1"
HDI_LEVEL_COUNTS_BY_YEAR_SQL = f"{_CURATED_WITH} SELECT Year, HDI_Level, count(*) AS rows FROM curated GROUP BY 1, 2"

_PEARSON = """CASE WHEN count(*) FILTER (WHERE HDI_Value IS NOT NULL AND FDI_Net_Inflows IS NOT NULL) >= 2
            AND stddev_samp(CASE WHEN FDI_Net_Inflows IS NOT NULL THEN HDI_Value END) > 0
            AND stddev_samp(CASE WHEN HDI_Value IS NOT NULL THEN FDI_Net_Inflows END) > 0
       THEN covar_samp(HDI_Value, FDI_Net_Inflows)
            / (stddev_samp(CASE WHEN FDI_Net_Inflows IS NOT NULL THEN HDI_Value END)
               * stddev_samp(CASE WHEN HDI_Value IS NOT NULL THEN FDI_Net_Inflows END)) END"""

REPORT_CORRELATION_SQL = f"""{_CURATED_WITH}
SELECT count(*) FILTER (WHERE HDI_Value IS NOT NULL AND FDI_Net_Inflows IS NOT NULL) AS pairs, {_PEARSON} AS pearson FROM curated
"""

REPORT_CORRELATION_BY_YEAR_SQL = f"""{_CURATED_WITH}
SELECT Year, count(*) FILTER (WHERE HDI_Value IS NOT NULL AND FDI_Net_Inflows IS NOT NULL) AS pairs, {_PEARSON} AS pearson
FROM curated GROUP BY Year
"""

REPORT_TREND_SQL = f"""{_CURATED_WITH}
SELECT Year, HDI_Value, FDI_Net_Inflows FROM curated WHERE Country_Code = (SELECT min(Country_Code) FROM curated) ORDER BY Year
"""

REPORT_DETAIL_SQL = f"""{_CURATED_WITH}
SELECT Country_Code, Country_Name, Year, HDI_Value, FDI_Net_Inflows, HDI_Level FROM curated WHERE Year BETWEEN 2000 AND 2010
"""


def _sql_ratio(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 AND isfinite({a} / {b}) THEN {a} / {b} END"


INDICATOR_FORMULA_FEATURES_SQL = f"""{_CURATED_WITH}
SELECT Country_Code, Year, GDP_to_HDI, FDI_Share, CASE WHEN isfinite(FDI_Share * 100) THEN FDI_Share * 100 END AS FDI_Share_Pct,
       CAST(15 - Education_Years AS DOUBLE) AS Schooling_Gap, CAST(NULL AS DOUBLE) AS Broken
FROM (SELECT *, {_sql_ratio('GDP_Per_Capita', 'HDI_Value')} AS GDP_to_HDI,
             {_sql_ratio('FDI_Net_Inflows', 'GDP_Per_Capita')} AS FDI_Share FROM curated)
"""

_WDI_PARSED_SQL = f"""
pages AS (SELECT r.response_id, r.indicator_code, CAST(json_extract(r.body, '$[1]') AS JSON[]) AS recs
          FROM wdi_responses r
          WHERE json_valid(r.body) AND json_type(r.body) = 'ARRAY' AND json_type(json_extract(r.body, '$[1]')) = 'ARRAY'
          QUALIFY row_number() OVER (PARTITION BY r.request_url ORDER BY r.response_id) = 1),
recs AS (SELECT response_id, indicator_code, unnest(recs) AS rec, unnest(range(len(recs))) AS record_no FROM pages),
wdi_parsed AS (
  SELECT rec->>'countryiso3code' AS Country_Code, rec->'country'->>'value' AS Country_Name, rec->>'date' AS Year,
         rec->'indicator'->>'id' AS Indicator_Code,
         CASE indicator_code WHEN 'NY.GDP.PCAP.CD' THEN 'GDP_Per_Capita' WHEN 'BX.KLT.DINV.CD.WD' THEN 'FDI_Net_Inflows' END AS Indicator_Name,
         TRY_CAST(rec->>'value' AS DOUBLE) AS Value, response_id * 1000000 + record_no AS line_no
  FROM recs
  WHERE TRY_CAST(rec->>'value' AS DOUBLE) IS NOT NULL
    AND rec->>'countryiso3code' IN (SELECT DISTINCT {_sql_norm('countryIsoCode')} FROM hdi_raw))"""

INDICATORS_INGEST_WDI_SQL = f"""WITH {_WDI_PARSED_SQL}
SELECT Country_Code, Country_Name, Year, Indicator_Code, Indicator_Name, Value FROM wdi_parsed WHERE Indicator_Name IS NOT NULL
"""

INDICATORS_REFRESH_SQL = (f"WITH {_WDI_PARSED_SQL}, {_HDI_PANEL_SQL},"
                          + _WDI_PANEL_SQL.replace("FROM wdi_raw", "FROM wdi_parsed")
                          + f",{_sql_curated('hdi_clean', 'wdi_clean')} SELECT * FROM curated")

WDI_REQUEST_PLAN_SQL = f"""
WITH codes AS (SELECT DISTINCT {_sql_norm('countryIsoCode')} AS code FROM hdi_raw),
numbered AS (SELECT code, CAST((row_number() OVER (ORDER BY code) - 1) // 25 + 1 AS INTEGER) AS chunk_no FROM codes),
chunks AS (SELECT chunk_no, CAST(count(*) AS INTEGER) AS codes, string_agg(code, ';' ORDER BY code) AS joined FROM numbered GROUP BY 1)
SELECT i.indicator_code, chunk_no, codes,
       'https://indicators.example.org/v2/country/' || joined || '/indicator/' || i.indicator_code || '?format=json&per_page=5000&page=1'
         AS request_url
FROM chunks, (VALUES ('NY.GDP.PCAP.CD'), ('BX.KLT.DINV.CD.WD')) AS i(indicator_code)
"""

PANEL_UNMATCHED_KEYS_SQL = f"""
WITH h AS (SELECT upper(trim(Country_Code)) AS Country_Code, Year, count(*) AS n FROM ({HDI_CLEAN_SQL}) GROUP BY ALL),
w AS (SELECT upper(trim(Country_Code)) AS Country_Code, Year, count(*) AS n FROM ({WDI_CLEAN_SQL}) GROUP BY ALL)
SELECT 'hdi' AS source, Country_Code, Year, n AS rows, Country_Code IN (SELECT Country_Code FROM w) AS area_known
FROM h ANTI JOIN w USING (Country_Code, Year)
UNION ALL
SELECT 'wdi', Country_Code, Year, n, Country_Code IN (SELECT Country_Code FROM h) FROM w ANTI JOIN h USING (Country_Code, Year)
"""
