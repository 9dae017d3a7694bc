"""Complete jobs: each reads a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir, ...)``; the remaining parameters have
defaults.  Jobs that produce files also take ``out_dir``; without one they
write below a fresh folder in the session's shared checkpoint folder.
"""

# Cutoff used when a job is run without one.
DEFAULT_AS_OF = "2007-01-01T00:00:00Z"

# Standard comparison cutoffs: the start of 2002, 2007 and 2009.
STANDARD_CUTOFFS = ("2002-01-01T00:00:00Z", "2007-01-01T00:00:00Z", "2009-01-01T00:00:00Z")

DEFAULT_ROUNDS = 5
