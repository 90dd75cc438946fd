"""Models trained on ratings, with parameters stored as distributed DataFrames."""
