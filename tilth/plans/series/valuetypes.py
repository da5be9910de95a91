"""Named constants for the value type IDs used by jobs."""

AIR_TEMPERATURE = 1  # in tenths of a degree Celsius
RAIN = 2  # in mm
HUMIDITY = 3  # in percent
RADIATION = 4  # in W/m2
WIND_DIRECTION = 6  # in degrees
SOIL_WATER = 10  # in percent by volume
SOIL_TEMPERATURE = 11  # in degrees Celsius
