"""Plans: the gold star schema, the advisory refresh and the reports built on them."""
