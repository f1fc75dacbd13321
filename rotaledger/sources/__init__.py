"""Read source tables from files, catalogs and databases, and write results safely."""
