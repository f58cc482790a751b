"""Runnable jobs: each takes a session and a folder of raw register tables.

Every function reads the Parquet tables in ``folder`` (see
:mod:`regiolens.sources.tables`) and returns a DataFrame.  Jobs that build a table of the
model, a cleaned register or one of the four reports also leave it in the folder that
:func:`regiolens.session.table_dir` names, where the next run replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiolens.operators.ordered import sort_rows
from regiolens.plans import audits as A
from regiolens.plans import export as X
from regiolens.plans import planning as N
from regiolens.plans import registers as R
from regiolens.plans import reports as P
from regiolens.plans import totals as T
from regiolens.plans import travel as V
from regiolens.plans.delivery import add_delivery
from regiolens.plans.events import property_figures
from regiolens.plans.model import RegionalModel, model_from_folder
from regiolens.session import job_output_dir, save_table, table_dir
from regiolens.sources.tables import Registers, RemoteRegisters, read_table
from regiolens.streaming.sessions import ingest_events, read_sessions


def _model(spark: SparkSession, folder: str):
    return model_from_folder(spark, folder)


def _centre_model(spark: SparkSession, folder: str):
    """A model whose two independent shared tables (centres, departments) are built concurrently."""
    return model_from_folder(spark, folder).prepare("clean_centres", "departments_keyed")


def _whole_model(spark: SparkSession, folder: str):
    """A model of the registers together with those of remote areas."""
    return RegionalModel(Registers(spark, folder).joined_with(RemoteRegisters(spark, folder)))


def _written(spark: SparkSession, folder: str, name: str, table: DataFrame) -> DataFrame:
    """Leave ``table`` in its lasting folder and return it from there, a report in its order."""
    saved = save_table(table, table_dir(spark, folder, name))
    return sort_rows(saved, P.REPORT_ORDER[name]) if name in P.REPORT_ORDER else saved


# ---- cleaned registers ----------------------------------------------------------


def clean_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cultural-centre register, one row per raw line."""
    return _written(spark, folder, "clean_centres", _model(spark, folder).clean_centres)


def clean_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinary-modality school rows with repaired place names and integer level flags."""
    return _written(spark, folder, "clean_schools", _model(spark, folder).clean_schools)


def flatten_census(spark: SparkSession, folder: str) -> DataFrame:
    """Population per census area and age, city districts merged."""
    return _model(spark, folder).flat_census


def census_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Kept population against each area's own Total row."""
    return R.census_total_check(Registers(spark, folder).census_rows)


def level_missing_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of empty level-flag cells in the raw school register."""
    return R.level_missing_share(Registers(spark, folder).school_rows)


# ---- model tables ----------------------------------------------------------------


def build_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Province dimension from the cleaned centres."""
    return _written(spark, folder, "provinces", _model(spark, folder).provinces)


def build_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Department dimension: census areas plus extra departments, with surrogate ids."""
    return _written(spark, folder, "departments", _model(spark, folder).departments)


def build_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Centre entity with resolved department ids."""
    return _written(spark, folder, "centres", _centre_model(spark, folder).centres)


def build_schools(spark: SparkSession, folder: str) -> DataFrame:
    """School entity: distinct (school_id, name, department_id)."""
    return _written(spark, folder, "schools", _model(spark, folder).schools)


def build_school_levels(spark: SparkSession, folder: str) -> DataFrame:
    """School-to-level bridge."""
    return _written(spark, folder, "school_levels", _model(spark, folder).school_levels)


def build_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population fact per age and department id."""
    return _written(spark, folder, "population", _model(spark, folder).population)


def build_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per e-mail address of each centre, null for none."""
    return _written(spark, folder, "contacts", _model(spark, folder).contacts)


# ---- reports and chart data -------------------------------------------------------


def levels_vs_population(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: level offerings beside age-band population."""
    return _written(spark, folder, "levels_vs_population", P.levels_vs_population(_model(spark, folder)))


def large_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: centres with capacity above 100."""
    return _written(spark, folder, "large_centres", P.large_centres(_centre_model(spark, folder)))


def department_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: schools, centres and population."""
    return _written(spark, folder, "department_profile", P.department_profile(_centre_model(spark, folder)))


def top_email_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: the most used e-mail provider, ties kept."""
    return _written(spark, folder, "top_email_provider", P.top_email_provider(_centre_model(spark, folder)))


def provider_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The provider winning most departments, with its share."""
    return P.provider_summary(P.top_email_provider(_centre_model(spark, folder)))


def centres_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-chart data: centres per province."""
    return sort_rows(P.centres_by_province(_centre_model(spark, folder)), P.REPORT_ORDER["centres_by_province"])


def level_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter data: population against schools per level group."""
    return P.level_scatter(P.levels_vs_population(_model(spark, folder)))


def schools_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of schools per department by province."""
    return P.schools_distribution(_model(spark, folder))


def approx_schools_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of schools per department by province."""
    return P.approx_schools_distribution(_model(spark, folder))


def per_capita_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter data: schools and centres per 1,000 inhabitants."""
    return P.per_capita_rates(P.department_profile(_centre_model(spark, folder)))


def province_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: departments, facilities, population and rates."""
    return P.province_profile(P.department_profile(_centre_model(spark, folder)))


def province_level_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: level offerings per 1,000 children of each band."""
    return P.province_level_coverage(P.levels_vs_population(_model(spark, folder)))


def province_age_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population per province and single year of age."""
    return P.province_age_population(_model(spark, folder))


def schools_per_level_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct schools per education level and province."""
    return P.schools_per_level_by_province(_model(spark, folder))


def top_provider_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: the most used e-mail provider, ties kept."""
    return P.top_provider_by_province(_centre_model(spark, folder))


def centre_capacity_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: stated capacities of centres."""
    return P.centre_capacity_by_province(_centre_model(spark, folder))


def centres_without_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: centres without a usable e-mail address."""
    return P.centres_without_contact(_centre_model(spark, folder))


def contacts_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: distinct centres and address rows."""
    return P.contacts_by_provider(_model(spark, folder))


def approx_contacts_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: approximate distinct centres and exact address rows."""
    return P.approx_contacts_by_provider(_model(spark, folder))


def population_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: population by five-year age group and its share."""
    return P.population_pyramid(_model(spark, folder))


def school_sector_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: ordinary schools by sector and setting, with their share."""
    return P.school_sector_mix(_model(spark, folder))


def centre_register_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: centres by year of last update, with their share."""
    return P.centre_register_freshness(_model(spark, folder))


def school_level_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: schools by number of education levels offered."""
    return P.school_level_overlap(_model(spark, folder))


# ---- planning ----------------------------------------------------------------------


def centre_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Departments without a cultural centre and without a school of some level, remote areas included."""
    return N.coverage_gaps(_whole_model(spark, folder))


def school_travel_need(spark: SparkSession, folder: str) -> DataFrame:
    """For each department and level without a school, the nearest department that has one, remote areas included."""
    return V.travel_need(_whole_model(spark, folder), read_table(spark, folder, "area_positions"))


def new_centre_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Ten departments for new cultural centres that save people most of their way, remote areas included."""
    return V.new_sites(_whole_model(spark, folder), read_table(spark, folder, "area_positions"))


def contact_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every e-mail address of both registers, with the schools, centres and departments that use it."""
    return N.contact_directory(_centre_model(spark, folder))


def facility_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: how schools per inhabitant go with cultural centres per inhabitant."""
    return N.facility_correlation(P.per_capita_rates(P.department_profile(_centre_model(spark, folder))))


def place_alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest known department for each spelling that resolves to none."""
    return N.alias_suggestions(_centre_model(spark, folder))


def population_density(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: inhabitants per square kilometre."""
    return N.population_density(_model(spark, folder), read_table(spark, folder, "area_surfaces"))


def school_demand_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Per department and level: children of school age now and in the next three years, beside the offerings."""
    return N.demand_outlook(_model(spark, folder))


def facility_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Schools by level, centres and population of the country, each province and each department."""
    return T.facility_totals(_centre_model(spark, folder))


def nearest_centre(spark: SparkSession, folder: str) -> DataFrame:
    """For each cultural centre with a position, the nearest other one and its distance."""
    return T.nearest_centres(Registers(spark, folder))


def previous_centre_opening(spark: SparkSession, folder: str) -> DataFrame:
    """For each centre with a department and an opening year, the last one that opened there before it."""
    return T.previous_openings(_centre_model(spark, folder))


def contact_count_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct e-mail addresses per province and overall, from summaries of departments left in their lasting folder."""
    summaries = save_table(T.contact_summaries(_centre_model(spark, folder)), table_dir(spark, folder, "contact_summaries"))
    return T.count_contacts(summaries, ["province"])


# ---- events ------------------------------------------------------------------------


def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's events in sessions, from a stream over the ``events`` files."""
    root = job_output_dir(spark, "event_sessions")
    # The pattern also takes a table that is a single file, which a stream doesn't accept by its name.
    ingest_events(spark, f"{folder}/events.parquet*", f"{root}/parts", f"{root}/checkpoint").awaitTermination()
    return read_sessions(spark, f"{root}/parts")


def event_property_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type and property: how many events have it, and figures of its numbers."""
    return property_figures(read_table(spark, folder, "events"))


# ---- audits -----------------------------------------------------------------------


def register_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per school register file: rows, repeats, ordinary and unmatched rows."""
    return A.register_delivery_summary(_model(spark, folder))


def unmatched_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Register spellings that resolve to no department."""
    return A.unmatched_place_names(_centre_model(spark, folder))


def centre_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Centres listed more than once with the same name and place."""
    return A.centre_duplicates(_model(spark, folder))


def duplicate_school_ids(spark: SparkSession, folder: str) -> DataFrame:
    """School ids with more than one entity row."""
    return A.duplicate_school_ids(_model(spark, folder))


# ---- writers ----------------------------------------------------------------------


def export_model_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the eight model tables as CSV folders under ``model_csv``; return their row counts."""
    return X.export_model_csv(_centre_model(spark, folder), table_dir(spark, folder, "model_csv"))


def regional_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Model, reports and chart data written as Parquet under ``refresh``; return their row counts."""
    return X.regional_model_refresh(_centre_model(spark, folder), table_dir(spark, folder, "refresh"))


def model_delivery_update(spark: SparkSession, folder: str) -> DataFrame:
    """Add the registers of remote areas to the model, keeping its ids; tables are written under ``delivered_model``."""
    return add_delivery(_model(spark, folder), RemoteRegisters(spark, folder), table_dir(spark, folder, "delivered_model"))
