"""Named jobs.  Each is a function of (spark, input_root) returning a DataFrame."""
