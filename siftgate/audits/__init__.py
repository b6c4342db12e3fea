"""Read-only reports for data stewards, over the source tables and the exported state.

Each public function takes a session and the directory of a Parquet warehouse, and returns a DataFrame.
"""
