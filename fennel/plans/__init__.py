"""End-to-end jobs over the rating and wine tables; each is a function of (spark, folder)."""
