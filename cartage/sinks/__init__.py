"""Write DataFrames to files and protect existing data at the destination."""
