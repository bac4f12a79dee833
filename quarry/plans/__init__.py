"""The business jobs, each a composition of DataFrame functions with one (spark, source_dir) entry per query."""
