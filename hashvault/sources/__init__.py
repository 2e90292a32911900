"""Landing tables in and stored tables out."""
