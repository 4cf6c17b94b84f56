"""Generic DataFrame operators, independent of the maintenance tables. All of them handle heavy data skew."""
