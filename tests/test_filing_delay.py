"""Filing delays of made-up reports around shifts from 6 pm to 1 am, placed by hand."""

from kerbside.plans.shifts import shift_filing_delay_summary


def test_reports_filed_around_a_shift(spark, scratch):
    def report(key, filed, start="30/12/1899 6:00:00 PM", end="30/12/1899 1:00:00 AM"):
        return (key, filed, start, end, " Pier ")

    rows = [
        report(1, "3/2/2020 4:30:00 PM"),  # 90 minutes before
        report(2, "3/2/2020 6:00:00 PM"),  # at the start
        report(3, "4/2/2020 12:59:59 AM"),  # a second before the end, past midnight
        report(4, "4/2/2020 1:00:00 AM"),  # at the end
        report(5, "4/2/2020 4:00:00 AM"),  # three hours after
        report(6, "4/2/2020 2:59:59 PM"),  # nearly a day after the start, too early for the next shift
        report(7, "4/2/2020 1:00:00 AM", end="30/12/1899 6:00:00 PM"),  # equal times
        report(8, "4/2/2020 1:00:00 AM", end="late"),
        report(9, "TBC"),
    ]
    names = "shift_report_id long, shift_report_date string, start_time string, end_time string, location string"
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/filing/shift_reports.parquet")
    (found,) = shift_filing_delay_summary(spark, f"{scratch}/filing").collect()
    assert tuple(found) == ("pier", 6, 1, 2, 3, 3.0)
