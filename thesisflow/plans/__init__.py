"""Whole jobs over the input tables of a deployment.

Every public function here takes the session and the folder holding the input
tables (plus run parameters) and returns a DataFrame.  Jobs that keep a ledger
write it below ``spark.checkpoint.dir`` (or a folder passed in) and return the
table read back from storage, so downstream work does not recompute it.
"""
