"""Parse report file names and identify the reports that still need to be downloaded."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import dates

# Reports are published as DD.MM.YY_NLDC_PSP. Extensions are listed in order of preference.
NAME_SUFFIX = "_NLDC_PSP"
FILE_EXTENSIONS = (".xls", ".pdf")

_DATED_NAME_PATTERN = rf"(\d\d)\.(\d\d)\.(\d\d){NAME_SUFFIX}"


def _base_name() -> Column:
    return F.substring_index("path", "/", -1)


def report_date_from_name() -> Column:
    """Parse the first report date in the base name of `path`; null if missing or invalid."""
    matched_name = F.regexp_extract(_base_name(), _DATED_NAME_PATTERN, 0)
    return F.regexp_replace(matched_name, _DATED_NAME_PATTERN, "20$3-$2-$1").try_cast(
        "date"
    )


def _published_name(report_date: Column | str, extension: Column) -> Column:
    return F.concat(
        F.date_format(report_date, "dd.MM.yy"), F.lit(NAME_SUFFIX), extension
    )


def filter_spreadsheets(files: DataFrame) -> DataFrame:
    """Keep the spreadsheets an archive run reads, including renamed copies and corrections."""
    return files.filter(F.col("path").endswith(FILE_EXTENSIONS[0]))


def scan_report_files(files: DataFrame) -> DataFrame:
    """Catalog a landing folder's spreadsheets from its file listing, without opening them."""
    report_date = report_date_from_name().alias("report_date")
    return filter_spreadsheets(files).select("path", "feed", report_date, "size_bytes")


def filter_published_reports(
    files: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Keep files whose name exactly matches the published name for a date in the range."""
    report_date = report_date_from_name()
    expected_names = [
        _published_name(report_date, F.lit(extension)) for extension in FILE_EXTENSIONS
    ]
    return files.filter(
        report_date.between(first_date, last_date) & _base_name().isin(*expected_names)
    )


def expand_feed_dates(feeds: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Explode each row of `feeds` into one row per `report_date` in the range."""
    return feeds.withColumn(
        "report_date", dates.explode_date_range(F.lit(first_date), F.lit(last_date))
    )


def build_report_calendar(
    files: DataFrame, feeds: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Build one row per feed and date in range; `is_done` marks reports found in either format."""
    all_feeds = feeds.select("feed").union(files.select("feed")).distinct()
    downloaded_reports = filter_published_reports(files, first_date, last_date).select(
        "feed",
        report_date_from_name().alias("report_date"),
        F.lit(True).alias("is_done"),
    )
    return (
        expand_feed_dates(all_feeds, first_date, last_date)
        .join(downloaded_reports.distinct(), ["feed", "report_date"], "left")
        .fillna(False)
    )


def build_missing_report_manifest(calendar: DataFrame) -> DataFrame:
    """List the candidate remote paths for each missing report, ranked by preference."""
    remote_path = F.concat_ws(
        "/",
        dates.fin_year("report_date"),
        F.date_format("report_date", "MMMM'%20'yyyy"),
        _published_name("report_date", F.col("ending")),
    )
    return (
        calendar.filter(~F.col("is_done"))
        .select(
            "feed",
            "report_date",
            F.posexplode(F.lit(list(FILE_EXTENSIONS))).alias("index", "ending"),
        )
        .withColumns({"preference": F.col("index") + 1, "remote_path": remote_path})
        .drop("index", "ending")
    )
