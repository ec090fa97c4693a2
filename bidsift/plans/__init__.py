"""Table lineage and the jobs that build, maintain and audit a release."""
