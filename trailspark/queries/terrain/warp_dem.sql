FROM {{prepare_dem}}
