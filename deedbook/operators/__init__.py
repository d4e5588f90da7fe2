"""DataFrame transformations shared by the jobs and the analyses."""
