"""Load jobs for the staging, operational (ODS), dimensional and mart layers."""
