"""End-to-end batch jobs: the full rollup, publishing, and incremental loads."""
