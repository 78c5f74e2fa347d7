"""The reporting calendar for the predefined queries: the first quarter of 2018.

Only the ``queries`` modules use these dates. Everything they call takes its dates as arguments.
"""

from datetime import date

from daybook.periods import Period

REPORT_DATES = (date(2018, 2, 1), date(2018, 3, 1), date(2018, 4, 1))
MONTHS = JANUARY, FEBRUARY, MARCH = tuple(map(Period.reported_on, REPORT_DATES))
QUARTER = Period(JANUARY.first, MARCH.last)
OPENING_DAY = QUARTER.eve

# The first working day after the New Year holidays.
FIRST_WORKING_DAY = date(2018, 1, 9)
