"""Source-agnostic DataFrame transformations for warehouse loads, reports, checks and analyses."""
