"""Command-line jobs: ``python -m millrace.jobs <job> --input ... --output ...``.

Each job reads its input location, runs one analysis on Spark and writes the
result to its output location; streaming jobs also take a checkpoint
folder and stop after a bounded run. ``python -m millrace.jobs --help``
lists them.
"""
