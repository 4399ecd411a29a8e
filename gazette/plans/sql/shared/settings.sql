-- All settings as one map.
SELECT map(list(setting_key), list(setting_value)) AS setting FROM portal_settings
