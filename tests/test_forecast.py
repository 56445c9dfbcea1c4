"""The room night forecast: its accuracy, its plain counts, and that it never looks ahead."""

import datetime as dt
import random
from collections import Counter

from innsight.plans import forecast

SILVER = "hotel string, arrival_date date, lead_time int, is_canceled int, reservation_status_date date, total_nights int"
DAY = forecast.FORECAST_DAY


def made_up_stays():
    draw = random.Random(8)
    for _ in range(600):
        arrival, lead, gone = dt.date(2015, 7, 1) + dt.timedelta(draw.randint(0, 790)), draw.choice((0, 5, 40, 300)), draw.choice((0, 0, 1))
        settled = arrival - dt.timedelta(draw.randint(0, lead)) if gone else arrival
        yield draw.choice(("A", "B", None)), arrival, lead, gone, draw.choice((settled, settled, None)), draw.choice((0, 1, 2, 9))
    yield "only booked later", dt.date(2017, 6, 1), 3, 0, None, 2
    yield "A", None, 3, 0, None, 2


def test_counts_are_exact_and_later_news_changes_no_forecast(spark):
    rows = list(made_up_stays())
    found = {(r.hotel, r.arrival_month): r for r in forecast.room_night_forecast(spark.createDataFrame(rows, SILVER)).collect()}
    nights = Counter()
    for hotel, arrival, _, gone, _, n in rows:
        if arrival and not gone:
            nights[hotel, arrival.replace(day=1)] += n
    assert set(found) == {(h, dt.date(2017, m, 1)) for h in ("A", "B", None) for m in range(1, 9)}
    for (hotel, month), r in found.items():
        assert (r.actual_room_nights, r.last_year_room_nights) == (nights[hotel, month], nights[hotel, month.replace(year=2016)])

    # As the rows looked on the day: nothing booked later, and later cancellations not yet made.
    then = [(h, a, lead, int(bool(gone and s and s <= DAY)), s if s and s <= DAY else None, n) for h, a, lead, gone, s, n in rows if a and a - dt.timedelta(lead) <= DAY]
    then.append(("A", dt.date(2017, 8, 31), 0, 0, None, 1))
    early = {(r.hotel, r.arrival_month): r.forecast_room_nights for r in forecast.room_night_forecast(spark.createDataFrame(then, SILVER)).collect()}
    assert early == {k: r.forecast_room_nights for k, r in found.items()} and max(early.values()) > 0
    assert forecast.room_night_forecast(spark.createDataFrame([], SILVER)).count() == 0


def test_forecast_beats_last_year(spark, data_dir):
    rows = forecast.room_night_forecast_from_tables(spark, f"{data_dir}/sf0.01").collect()
    error = sum(abs(r.forecast_room_nights - r.actual_room_nights) for r in rows)
    assert error <= 0.8 * sum(abs(r.last_year_room_nights - r.actual_room_nights) for r in rows)
    assert abs(sum(r.forecast_room_nights for r in rows) / sum(r.actual_room_nights for r in rows) - 1) < 0.1
