"""Pipeline stages, from downloads through Bronze, Silver and Gold to the warehouse."""
