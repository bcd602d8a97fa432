"""Jobs: each loads the stored tables it needs, composes operators and returns a DataFrame.

Every job module also keeps reference SQL (DuckDB dialect) for the jobs whose
result SQL can state, so tests can compare two independent formulations.
"""
