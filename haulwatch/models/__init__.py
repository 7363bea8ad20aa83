"""Jobs that train machine learning models on the feeds."""
