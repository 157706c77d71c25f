SELECT * FROM {{rings payments}}
