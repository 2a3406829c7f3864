"""DataFrame -> DataFrame building blocks of the settlement flow and its reports."""
