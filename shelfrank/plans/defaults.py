"""Default job parameters.

Jobs never read the system clock. The dates and the brand below are specific to the sample feeds, so the CLI never
uses them as defaults.
"""

from datetime import date, datetime

SAMPLE_BRAND = "Velmorrix"

AS_OF_DATE = date(2023, 7, 1)
AS_OF_TIME = datetime(2023, 7, 1, 12)
TRAINING_CUTOFF = datetime(2023, 6, 24)

# The clickstream starts on 5 April 2023, so this is the first date with a full 14-day window.
FIRST_AS_OF_DATE = date(2023, 4, 18)

# Feature importances of clicks, wishlist and cart for scoring without training.
DEFAULT_IMPORTANCES = (0.1, 0.6, 0.3)

DEFAULT_EFFORT = "full"
