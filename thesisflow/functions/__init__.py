"""Column expressions shared by the jobs (all JVM-side except ``strip_accents``)."""
