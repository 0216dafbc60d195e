"""Generic DataFrame operators, independent of any dataset's columns or catalogues."""
