"""Jobs over a folder of tables: each takes (spark, data_dir), reads the Parquet tables it
needs from ``data_dir`` and returns the result DataFrame.

The register tables are ``register_rows`` (one row per CSV line of each landing file) and
``landing_files`` (the landing-folder listing); the dashboard tables are ``roster_rows``
(published rosters), ``departure_rows`` and ``pay_scale_rows``.  Jobs that publish files
write them under a fresh folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadro.operators import agencies, approx, balance, careers, cohort, enrich, explore, filter_cube, history, leavers, quality, reports, standardize
from quadro.plans import etl, history_table, upload_review
from quadro.session import shared_dir
from quadro.sources import csv_files, landing, metadata, pay_scale
from quadro.sources.register import bind_register
from quadro.sources.tables import read_or_empty, read_table
from quadro.spec import DEFAULT_TITLE

# Report parameters.
AS_OF = "2026-03-01"
TOP_K = 20
TOP_K_BY_ROLE = 10
RATE_MIN_N = 3
RATE_K = 15
SINCE_YEAR = 2010
SEARCH_PATTERN = "coordena|^especial"
FILTER = {"has_role": "Sim", "career_class": "ESPECIAL"}
DEPARTURE_SCHEMA = "line_no bigint, ano string, cargo string, quantidade_de_desligamentos string"
COHORT_TITLES = [DEFAULT_TITLE, "ENGENHEIRO", "CONTADOR"]


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "register_rows")


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _bound(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_register(_register(spark, data_dir), _landing(spark, data_dir))


def _winning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All register rows of each period's winning file."""
    return etl.bind_file_rows(_register(spark, data_dir), etl.winning_files(_landing(spark, data_dir)))


def _roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.roster_from_register(_register(spark, data_dir), _landing(spark, data_dir))


def _shared_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster for jobs that read it more than once, written once and read back."""
    path = shared_dir(spark, "roster")
    _roster(spark, data_dir).write.parquet(path)
    return etl.read_roster(spark, path)


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.load_enriched_roster(read_table(spark, data_dir, "roster_rows"))


def _departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.scan_departures(read_table(spark, data_dir, "departure_rows"))


def _scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_scale.typed_pay_scale(read_table(spark, data_dir, "pay_scale_rows"))


# Cohort selection and consolidation, over every file of the register.

def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.cohort_filter(_register(spark, data_dir))


def cohort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.cohort_records(_bound(spark, data_dir))


def base_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.base_record(_bound(spark, data_dir))


def role_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.role_candidates(_bound(spark, data_dir))


def first_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.first_role(_bound(spark, data_dir))


def build_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.build_roster(_bound(spark, data_dir))


# Column standardisation of register rows.

def clean_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.clean_sentinels(_register(spark, data_dir))


def grade_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.grade_labels(_register(spark, data_dir))


def validate_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.validate_grade(_register(spark, data_dir))


def role_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.role_labels(_register(spark, data_dir))


# Landing listing.

def select_snapshot_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.select_snapshot_input(_landing(spark, data_dir))


def snapshot_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.snapshot_period(_landing(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.normalize_headers(_landing(spark, data_dir))


# Whole ETL and its outputs.

def register_to_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish (roster partitioned by period, then metadata) and read back."""
    register, listing = _register(spark, data_dir), _landing(spark, data_dir)
    files = etl.winning_files(listing)
    out = shared_dir(spark, "roster")
    etl.publish_roster(etl.roster_for_files(register, files), files, f"{out}/roster", f"{out}/metadata")
    return etl.read_roster(spark, f"{out}/roster")


def snapshot_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the roster and its metadata, then read the label of each published period."""
    register, listing = _register(spark, data_dir), _landing(spark, data_dir)
    files = etl.winning_files(listing)
    out = shared_dir(spark, "metadata")
    etl.publish_roster(etl.roster_for_files(register, files), files, f"{out}/roster", f"{out}/metadata")
    periods = etl.read_roster(spark, f"{out}/roster").select("period").distinct()
    return metadata.read_metadata(spark, f"{out}/metadata", periods)


def roster_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = shared_dir(spark, "roster-csv")
    csv_files.write_roster_csv(_roster(spark, data_dir), out)
    return csv_files.read_roster_csv(spark, out, etl.ROSTER_COLUMNS)


def multi_cohort_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.multi_cohort_roster(_register(spark, data_dir), _landing(spark, data_dir), COHORT_TITLES)


def flagship_top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten agencies employing most of the cohort per period, split by role flag."""
    return reports.top_agencies_by_role(_roster(spark, data_dir), k=TOP_K_BY_ROLE, exclude_blank=True)


def headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.headcount_trend(_roster(spark, data_dir))


def grade_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grade_validation_report(_roster(spark, data_dir))


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_persons(_winning_rows(spark, data_dir))


# Validation of the register.

def quarantine_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean register and the quarantined rows apart, and return why rows are quarantined."""
    path = shared_dir(spark, "register")
    quality.split_register(_register(spark, data_dir), _landing(spark, data_dir), f"{path}/clean", f"{path}/quarantine")
    return quality.reasons(spark.read.parquet(f"{path}/quarantine"))


def register_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.register_quality_profile(_bound(spark, data_dir), _register(spark, data_dir))


def namesake_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.namesake_keys(_register(spark, data_dir))


# Changes between snapshots.

def joiners_and_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.joiners_and_leavers(_shared_roster(spark, data_dir))


def role_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.role_changes(_shared_roster(spark, data_dir))


def grade_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.grade_progression(_shared_roster(spark, data_dir))


def agency_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.agency_transfers(_shared_roster(spark, data_dir))


def agency_headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort headcount per agency and period, with the change since the previous period."""
    return history.agency_headcount_trend(_roster(spark, data_dir))


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the roster, then merge its periods one by one, in order, into a stored
    history table; each merge writes only the versions that the month ends, extends or starts."""
    out = shared_dir(spark, "history")
    register, listing = _register(spark, data_dir), _landing(spark, data_dir)
    files = etl.winning_files(listing)
    etl.publish_roster(etl.roster_for_files(register, files), files, f"{out}/roster", f"{out}/metadata")
    roster = etl.read_roster(spark, f"{out}/roster")
    periods = [r["period"] for r in history.period_chain(roster).orderBy("position").select("period").collect()]
    for period in periods:
        history_table.merge_month(roster, f"{out}/history", period)
    return history_table.read_history(spark, f"{out}/history")


def class_progression_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people who moved up a grade since the previous period."""
    return careers.class_progression_rate(_shared_roster(spark, data_dir))


def role_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long role holders have held their role, per period and role level."""
    return careers.role_tenure(_roster(spark, data_dir))


def attrition_by_entry_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many people of each public-service entry year have left the cohort."""
    return careers.attrition_by_entry_year(_shared_roster(spark, data_dir))


def progression_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which each current member may move up a grade."""
    return careers.progression_calendar(_shared_roster(spark, data_dir))


def career_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and share of role holders of every career in the register, per period."""
    return careers.career_comparison(_winning_rows(spark, data_dir))


def leaver_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where people went who left the cohort: to other careers, or out of the register."""
    return leavers.leaver_destinations(_shared_roster(spark, data_dir), _winning_rows(spark, data_dir))


def departures_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who left by the monthly registers against the departures sheet, per year."""
    return leavers.departures_check(_shared_roster(spark, data_dir), _departures(spark, data_dir))


def agency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's share of everyone who works in an agency, per period."""
    return agencies.agency_coverage(_winning_rows(spark, data_dir), _roster(spark, data_dir))


def secondment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with a role in another agency than their own, and whether its level allows that."""
    people = cohort.consolidate(_winning_rows(spark, data_dir))
    return agencies.secondment_audit(people.join(etl.winning_files(_landing(spark, data_dir)).select("file_id", "period"), "file_id"))


def upload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each upload that lost its month would change in the published roster."""
    return upload_review.upload_differences(_register(spark, data_dir), _landing(spark, data_dir))


# Dashboard load and per-value derivations.

def load_enriched_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def career_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.career_classes(_enriched(spark, data_dir))


def entry_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.entry_years(_enriched(spark, data_dir))


def entry_year_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.entry_years_lenient(_enriched(spark, data_dir))


def classify_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.role_classes(_enriched(spark, data_dir))


# Filters and search.

def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.filter_options(_enriched(spark, data_dir))


def filter_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.filter_roster(_enriched(spark, data_dir), **FILTER)


def detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.detail_view(_enriched(spark, data_dir))


def search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.search_rows(explore.detail_view(_enriched(spark, data_dir)), SEARCH_PATTERN)


def search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.search_counts(explore.detail_view(_enriched(spark, data_dir)), SEARCH_PATTERN)


def export_filtered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the filtered roster per period and read the files back as text."""
    filtered = explore.filter_roster(_enriched(spark, data_dir), **FILTER)
    out = shared_dir(spark, "export")
    csv_files.export_filtered_csv(filtered, out)
    return csv_files.read_export(spark, out, enrich.ENRICHED_COLUMNS)


# Headline figures and breakdowns of the published rosters.

def headcount_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headcount_kpis(_enriched(spark, data_dir))


def distinct_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_agencies(_enriched(spark, data_dir))


def modal_entry_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.modal_entry_year(_enriched(spark, data_dir))


def mean_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_tenure(_enriched(spark, data_dir), AS_OF)


def grade_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grade_by_role(_enriched(spark, data_dir))


def grade_by_role_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grade_by_role_pct(_enriched(spark, data_dir))


def entries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.entries_by_year(_enriched(spark, data_dir))


def class_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_by_role(_enriched(spark, data_dir))


def class_by_role_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_by_role_wide(_enriched(spark, data_dir))


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_share(_enriched(spark, data_dir))


def role_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.role_type_share(_enriched(spark, data_dir))


def role_level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.role_level_histogram(_enriched(spark, data_dir))


def mean_level_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_level_by_class(_enriched(spark, data_dir))


def top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_agencies(_enriched(spark, data_dir), k=TOP_K).select("period", "agency", "n", "agency_rank")


def top_agencies_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_agencies_by_role(_enriched(spark, data_dir), k=TOP_K_BY_ROLE)


def role_rate_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.role_rate_by_agency(_enriched(spark, data_dir), min_n=RATE_MIN_N, k=RATE_K)


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_tenure_quantiles(_enriched(spark, data_dir), AS_OF)


# Pay.

def pay_scale_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_scale.pay_scale_join(_enriched(spark, data_dir), _scale(spark, data_dir))


def role_cost_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_scale.role_cost_by_agency(_enriched(spark, data_dir), _scale(spark, data_dir))


# Entries against departures.

def scan_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _departures(spark, data_dir)


def yearly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.yearly_balance(_enriched(spark, data_dir), _departures(spark, data_dir), SINCE_YEAR)


def net_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.net_balance(yearly_balance(spark, data_dir))


def attrition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.attrition_totals(yearly_balance(spark, data_dir))


def balance_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance.balance_long(yearly_balance(spark, data_dir))


def kpis_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headline figures of every filter choice as a table, a folder for each period, and read it back."""
    path = shared_dir(spark, "kpis")
    figures = filter_cube.kpis_by_filter(_enriched(spark, data_dir))
    figures.hint("rebalance", "period").write.partitionBy("period").parquet(path)
    return spark.read.schema(figures.schema).parquet(path).select(*figures.columns)


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dashboard of every period, from the register; a missing departures sheet counts as empty."""
    roster = enrich.null_tokens(_shared_roster(spark, data_dir), enrich.ROSTER_BASE)
    enriched = enrich.enrich_roster(roster)
    sheet = read_or_empty(spark, f"{data_dir}/departure_rows.parquet", DEPARTURE_SCHEMA)
    movements = balance.balance_long(balance.yearly_balance(enriched, balance.scan_departures(sheet), SINCE_YEAR))
    return reports.dashboard_report(enriched, movements, TOP_K_BY_ROLE)
