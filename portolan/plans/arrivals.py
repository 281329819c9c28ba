"""Reports over cleaned arrival records.

All of them aggregate the fact-sized input first (partial aggregation per task absorbs hot keys,
such as the one port holding a tenth of every month's arrivals) and join only the small aggregates.
Shares use a scalar subquery for the grand total rather than a cross join or a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions.dates import MAX_DAY_OFFSET, MIN_DAY_OFFSET, sas_date, valid_day_offset
from portolan.operators.stats import exact_quantiles
from portolan.plans.model import cleaned_arrivals
from portolan.sources.tables import read_raw

# Size of the distinct-count sketch: 2^16 registers give a relative standard error of about 0.4%,
# so every group's estimate stays well inside 2%; below about 2^14 distinct values the sketch
# keeps the hashes themselves and is exact up to hash collisions.
SKETCH_LG_K = 16
# Rank accuracy of quantile sketches: a returned value's rank is within n / 10000 of the exact one.
QUANTILE_ACCURACY = 10000


def _count(alias: str = "arrivals"):
    return F.count(F.lit(1)).alias(alias)


def _names_per_code(residence_codes: DataFrame) -> DataFrame:
    """Per listed code: its distinct non-NULL names, sorted and joined with ' | '."""
    return (
        residence_codes.where(F.col("Name").isNotNull())
        .groupBy(F.col("code").cast("double").alias("__code"))
        .agg(F.array_join(F.array_sort(F.collect_set("Name")), " | ").alias("names"))
    )


def stays(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with ``stay_days`` = depdate - arrdate where the arrival offset is a valid
    date, the departure offset is present and not earlier than the arrival."""
    dep, arr = F.col("depdate"), F.col("arrdate")
    ok = valid_day_offset(arr) & dep.isNotNull() & ~F.isnan(dep) & (dep >= arr)
    return cleaned.where(ok).withColumn("stay_days", dep - arr)


def present_by_day(cleaned: DataFrame) -> DataFrame:
    """Visitors in the country on each day, from the first to the last date of any stay.

    A stay adds a visitor on its arrival date and takes one away after its departure date, so running sums
    over the calendar give the totals, however many stays overlap. A departure before the arrival makes no
    stay; one without a departure date is open and counted apart, from its arrival on.
    """
    begins, ends = sas_date("arrdate"), sas_date("depdate")

    def change(day, present, opened, date):
        return F.struct(day.alias("day"), F.lit(present).alias("present"), F.lit(opened).alias("opened"), date.alias("date"))

    stay = F.array(change(begins, 1, 0, begins), change(F.date_add(ends, 1), -1, 0, ends))
    changes = F.when(ends >= begins, stay).when(begins.isNotNull() & ends.isNull(), F.array(change(begins, 0, 1, begins)))
    by_day = cleaned.select(F.inline(changes)).groupBy("day").agg(
        F.sum("present").alias("present"), F.sum("opened").alias("opened"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    days = by_day.agg(F.min("first").alias("first"), F.max("last").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    calendar = days.join(by_day, "day", "left").withColumn("year", F.year("day"))
    # running sums within each year, on top of the years before it
    upto, before = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    counts = ("present", "opened")
    years = calendar.groupBy(F.col("year").alias("__year")).agg(*[F.sum(c).alias(c) for c in counts])
    earlier = years.select("__year", *[F.sum(c).over(Window.orderBy("__year").rowsBetween(*before)).alias(f"{c}_before") for c in counts])
    so_far = {c: F.sum(c).over(Window.partitionBy("year").orderBy("day").rowsBetween(*upto)) for c in counts}
    joined = calendar.withColumns(so_far).join(earlier, F.col("year") == F.col("__year"))
    total = [F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"{c}_before"), F.lit(0)) for c in counts]
    return joined.select("day", total[0].alias("present"), total[1].alias("open_stays"))


# ---------------------------------------------------------------------------------------------
# Jobs


def visitors_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors are in the country on each day, not just how many arrive."""
    return present_by_day(cleaned_arrivals(spark, data_dir, "arrdate", "depdate"))


def arrivals_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per calendar year and month of the decoded arrival date (NULL date one group)."""
    d = sas_date("arrdate")
    return cleaned_arrivals(spark, data_dir, "arrdate").groupBy(
        F.year(d).alias("arrival_year"), F.month(d).alias("arrival_month")
    ).agg(_count())


def arrivals_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per calendar year and ISO week of the arrival date."""
    d = sas_date("arrdate")
    return cleaned_arrivals(spark, data_dir, "arrdate").groupBy(
        F.year(d).alias("arrival_year"), F.weekofyear(d).alias("arrival_week")
    ).agg(_count())


def arrivals_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per weekday of the arrival date, Sunday = 1 to Saturday = 7."""
    d = sas_date("arrdate")
    return cleaned_arrivals(spark, data_dir, "arrdate").groupBy(F.dayofweek(d).alias("arrival_weekday")).agg(
        _count()
    )


def arrivals_by_residence_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per residence code with its listed name(s)."""
    counts = cleaned_arrivals(spark, data_dir, "i94res").groupBy("i94res").agg(_count())
    names = _names_per_code(read_raw(spark, data_dir, "residence_codes"))
    joined = counts.join(names, counts["i94res"] == names["__code"], "left")
    return joined.select("i94res", "names", "arrivals")


def arrivals_by_port_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and distinct admission numbers per admission port and monthly batch."""
    return cleaned_arrivals(spark, data_dir, "i94port", "i94mon", "admnum").groupBy("i94port", "i94mon").agg(
        _count(), F.count_distinct("admnum").alias("travellers")
    )


def arrivals_by_visa_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and their share per visa category, admission class and travel mode."""
    cleaned = cleaned_arrivals(spark, data_dir, "i94visa", "visatype", "i94mode")
    counts = cleaned.groupBy("i94visa", "visatype", "i94mode").agg(_count())
    return counts.withColumn("share", F.col("arrivals") / counts.agg(F.sum("arrivals")).scalar())


def arrivals_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned arrival with the listed name(s) of its residence code; a code with two names
    gives two rows, an unlisted or NULL code one row with a NULL name."""
    cleaned = cleaned_arrivals(spark, data_dir, "cicid", "i94res").select("cicid", "i94res")
    codes = read_raw(spark, data_dir, "residence_codes").select(
        F.col("code").cast("double").alias("__code"), F.col("Name").alias("country_name")
    )
    joined = cleaned.join(codes, cleaned["i94res"] == codes["__code"], "left")
    return joined.select("cicid", "i94res", "country_name")


def late_filed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly batch: rows, rows that arrived in an earlier month (late filings), in a later
    month, and rows without a usable arrival date."""
    d = sas_date("arrdate")
    arrived = F.year(d) * 12 + F.month(d)
    filed = F.col("i94yr") * 12 + F.col("i94mon")
    return cleaned_arrivals(spark, data_dir, "i94yr", "i94mon", "arrdate").groupBy("i94yr", "i94mon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d.isNotNull() & (arrived < filed)).alias("late"),
        F.count_if(d.isNotNull() & (arrived > filed)).alias("early"),
        F.count_if(d.isNull()).alias("undated"),
    )


def date_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting arrivals with missing, zero, out-of-range or inconsistent dates."""
    arr, dep = F.col("arrdate"), F.col("depdate")
    missing = arr.isNull() | F.isnan(arr)
    out_of_range = ~missing & ((arr < MIN_DAY_OFFSET) | (arr > MAX_DAY_OFFSET))
    return cleaned_arrivals(spark, data_dir, "arrdate", "depdate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("null_arrdate"),
        F.count_if(arr == 0).alias("zero_arrdate"),
        F.count_if(out_of_range).alias("out_of_range"),
        F.count_if(dep.isNull() | F.isnan(dep)).alias("null_depdate"),
        F.count_if(valid_day_offset(arr) & valid_day_offset(dep) & (dep < arr)).alias(
            "dep_before_arr"
        ),
    )


def top_ports_per_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each residence code's ``k`` busiest admission ports (ties to the smaller port text)."""
    counts = (
        cleaned_arrivals(spark, data_dir, "i94res", "i94port")
        .where(F.col("i94res").isNotNull() & F.col("i94port").isNotNull())
        .groupBy("i94res", "i94port")
        .agg(_count())
    )
    # The window runs on the per-(code, port) counts, so a group holds one row per port.
    w = Window.partitionBy("i94res").orderBy(F.col("arrivals").desc(), F.col("i94port").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("i94res", F.col("rank").cast("int").alias("rank"), "i94port", "arrivals")


def stay_length_by_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission class: number of stays, mean, exact median and longest stay in days."""
    s = stays(cleaned_arrivals(spark, data_dir, "visatype", "arrdate", "depdate"))
    basic = s.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("stay_days").alias("mean_days"),
        F.max("stay_days").alias("max_days"),
    )
    median = exact_quantiles(s, ["visatype"], "stay_days", {"median_days": 0.5})
    joined = basic.join(median, basic["visatype"].eqNullSafe(median["visatype"]), "left")
    return joined.select(basic["visatype"], "stays", "mean_days", "median_days", "max_days")


def stay_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per residence code: exact number of stays and sketch-based 50/90/99% stay lengths."""
    s = stays(cleaned_arrivals(spark, data_dir, "i94res", "arrdate", "depdate")).where(F.col("i94res").isNotNull())
    q = F.percentile_approx("stay_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_code = s.groupBy("i94res").agg(F.count(F.lit(1)).alias("stays"), q.alias("__q"))
    return per_code.select(
        "i94res",
        "stays",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def arrivals_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per ten-year age band (NULL when age is missing or negative) and gender."""
    age = F.col("i94bir")
    band = F.when(
        age.isNotNull() & ~F.isnan(age) & (age >= 0), (F.floor(age / 10) * 10).cast("int")
    )
    return cleaned_arrivals(spark, data_dir, "i94bir", "gender").groupBy(band.alias("age_band"), "gender").agg(_count())


def admission_sketches(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: exact rows and a mergeable HyperLogLog sketch (``__sketch``, binary) of the
    distinct admission numbers. Sketches of disjoint batches (say, one per monthly file) can be
    stored and later combined with ``hll_union_agg`` instead of rescanning the records."""
    return cleaned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg(F.col("admnum").cast("string"), SKETCH_LG_K).alias("__sketch"),
    )


def distinct_admissions_by_port_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission port: exact rows and the number of distinct admission numbers, estimated
    from a HyperLogLog sketch. Memory per port is bounded (small ports keep a short exact list of
    hashes, large ones a fixed register array), so a port holding a tenth of all records costs
    no more state than any other."""
    sketches = admission_sketches(cleaned_arrivals(spark, data_dir, "i94port", "admnum"), ["i94port"])
    return sketches.select(
        "i94port", "rows", F.hll_sketch_estimate("__sketch").alias("admissions")
    )


def country_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residence codes listed with two or more distinct names, and the arrivals they affect."""
    codes = read_raw(spark, data_dir, "residence_codes")
    conflicts = (
        codes.where(F.col("Name").isNotNull())
        .groupBy("code")
        .agg(F.count_distinct("Name").alias("names"))
        .where(F.col("names") >= 2)
    )
    counts = cleaned_arrivals(spark, data_dir, "i94res").groupBy("i94res").agg(_count())
    joined = conflicts.join(counts, F.col("code").cast("double") == F.col("i94res"), "left")
    return joined.select("code", "names", F.coalesce("arrivals", F.lit(0)).alias("arrivals"))


def overstays_by_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission class: arrivals, arrivals with a permitted-stay date (``dtaddto`` written
    MMDDYYYY; ``D/S``, duration of status, has none), those that departed after that date, and
    those with a permitted date but no recorded departure yet, plus the late share."""
    permitted = F.try_to_date(F.col("dtaddto"), "MMddyyyy")
    departed = sas_date("depdate")
    limited = permitted.isNotNull()
    per_class = cleaned_arrivals(spark, data_dir, "visatype", "dtaddto", "depdate").groupBy("visatype").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(limited).alias("with_limit"),
        F.count_if(limited & departed.isNotNull() & (departed > permitted)).alias("departed_late"),
        F.count_if(limited & departed.isNull()).alias("no_departure"),
    )
    return per_class.withColumn(
        "late_share", F.try_divide(F.col("departed_late"), F.col("with_limit"))
    )


def arrivals_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and distinct flight numbers per carrier (as stored, NULL a group) and monthly
    batch."""
    return cleaned_arrivals(spark, data_dir, "airline", "i94mon", "fltno").groupBy("airline", "i94mon").agg(
        _count(), F.count_distinct("fltno").alias("flights")
    )


def citizenship_residence_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per residence code: arrivals, those whose citizenship code differs from it, and the most
    frequent such citizenship code (ties to the smaller code) with its arrivals."""
    cleaned = cleaned_arrivals(spark, data_dir, "i94res", "i94cit").where(F.col("i94res").isNotNull())
    pairs = cleaned.groupBy("i94res", "i94cit").agg(_count())
    other = F.col("i94cit").isNotNull() & (F.col("i94cit") != F.col("i94res"))
    top = F.min(F.when(other, F.struct((-F.col("arrivals")).alias("neg"), F.col("i94cit").alias("cit"))))
    per_code = pairs.groupBy("i94res").agg(
        F.sum("arrivals").alias("arrivals"),
        F.coalesce(F.sum(F.when(other, F.col("arrivals"))), F.lit(0)).alias("other_citizenship"),
        top.alias("__top"),
    )
    return per_code.select(
        "i94res",
        "arrivals",
        "other_citizenship",
        F.col("__top.cit").alias("top_citizenship"),
        (-F.col("__top.neg")).alias("top_citizenship_arrivals"),
    )


def stay_length_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission port (as stored, NULL a group): number of stays, mean, exact median and 90th
    percentile of the stay in days. The busiest port holds a tenth of all stays; the exact
    percentiles never gather it into one task."""
    s = stays(cleaned_arrivals(spark, data_dir, "i94port", "arrdate", "depdate"))
    basic = s.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("stay_days").alias("mean_days")
    )
    q = exact_quantiles(s, ["i94port"], "stay_days", {"median_days": 0.5, "p90_days": 0.9})
    joined = basic.join(q, basic["i94port"].eqNullSafe(q["i94port"]), "left")
    return joined.select(basic["i94port"], "stays", "mean_days", "median_days", "p90_days")
