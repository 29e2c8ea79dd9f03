"""tabscope: profile, clean and summarise many tables at once on Spark.

Every operator takes a DataFrame that holds many datasets side by side (one
dataset per value of a key such as ``upload_id``) and returns a DataFrame of
per-dataset results. Work is expressed with DataFrame operations so that
Catalyst prunes columns, pushes filters into scans and partially aggregates
before each shuffle; no dataset is ever collected to the driver or into one
task.
"""

__version__ = "0.1.0"
