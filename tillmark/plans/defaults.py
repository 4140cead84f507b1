"""Default reporting dates for jobs run without date arguments. No job reads the system clock."""

from datetime import date

AS_OF = date(2022, 12, 13)
YEAR_START = date(AS_OF.year, 1, 1)

# The promotion analysis covers sales and promotions after this date.
CUTOFF = YEAR_START

# Date range for the year-over-year reports and the vendor ranking.
SEASON_START = date(2020, 2, 1)
SEASON_END = date(2020, 11, 30)
