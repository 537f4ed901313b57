"""Jobs that span the catalog and user tables: cascading deletes and full log replay."""
