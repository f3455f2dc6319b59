"""End-to-end jobs. Each public function here takes (spark, tables_dir): it reads the input tables
of that folder, runs one job or report, writes what the job stores under a new folder in the
session's checkpoint root, and returns the job's result as a DataFrame."""
