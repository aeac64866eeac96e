"""End-to-end pipelines that define the jobs to run, their order and their input rows."""
