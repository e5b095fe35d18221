"""Station and page-view reports built from the generic operators."""
