-- Trade flows with the reporter's release record for the same period and the commodity
-- crosswalk (DuckDB dialect).
SELECT f.typecode, f.freqcode, CAST(f.refperiodid AS VARCHAR) AS refperiodid, f.refyear, f.refmonth, f.period,
       f.reportercode, f.reporteriso, f.reporterdesc, f.flowcode, f.flowdesc, f.partnercode, f.partneriso,
       f.partnerdesc, f.partner2code, f.classificationcode, f.cmdcode, f.cmddesc, f.aggrlevel,
       CAST(f.isleaf AS BIGINT) AS isleaf, f.qtyunitcode, f.qtyunitabbr, f.qty, f.netwgt, f.grosswgt, f.fobvalue,
       f.primaryvalue, CAST(f.isreported AS BIGINT) AS isreported, CAST(f.isaggregate AS BIGINT) AS isaggregate,
       f.cmd_code, a.datasetcode, a.typecode AS avail_typecode, a.freqcode AS avail_freqcode, a.period AS avail_period,
       a.reportercode AS avail_reportercode, a.reporteriso AS avail_reporteriso, a.reporterdesc AS avail_reporterdesc,
       a.classificationcode AS avail_classificationcode, a.classificationsearchcode AS avail_classificationsearchcode,
       CAST(a.isoriginalclassification AS BIGINT) AS avail_isoriginalclassification,
       CAST(a.isextendedflowcode AS BIGINT) AS isextendedflowcode,
       CAST(a.isextendedpartnercode AS BIGINT) AS isextendedpartnercode,
       CAST(a.isextendedpartner2code AS BIGINT) AS isextendedpartner2code,
       CAST(a.isextendedcmdcode AS BIGINT) AS isextendedcmdcode,
       CAST(a.isextendedcustomscode AS BIGINT) AS isextendedcustomscode,
       CAST(a.isextendedmotcode AS BIGINT) AS isextendedmotcode,
       a.totalrecords, a.datasetchecksum, a.firstreleased, a.lastreleased, a.totalrecords_prev, a.prev_periods,
       a.totalrecords_normalized,
       x.sub_commodity, x.mapped_commodity_name, x.comtrade_hs_names, x.comtrade_hs_codes,
       try_strptime(CAST(f.refperiodid AS VARCHAR), '%Y%m%d') AS date,
       CASE f.cmdcode
           WHEN 100390 THEN 'Barley'
           WHEN 271113 THEN 'LPG'
           WHEN 151419 THEN 'Canola'
           WHEN 100590 THEN 'Corn'
           WHEN 110220 THEN 'Corn'
           WHEN 110313 THEN 'Corn'
           WHEN 110423 THEN 'Corn'
           WHEN 230210 THEN 'Corn'
           WHEN 230310 THEN 'Corn'
           WHEN 230330 THEN 'Corn'
           WHEN 270900 THEN 'Crude Oil'
           WHEN 271114 THEN 'Ethylene and Other Gases'
           WHEN 271019 THEN 'Gasoline'
           WHEN 271012 THEN 'Diesel'
           WHEN 271020 THEN 'Diesel'
           WHEN 271112 THEN 'LPG'
           WHEN 271119 THEN 'Petroleum Gases'
           WHEN 151411 THEN 'Rapeseed'
           WHEN 230649 THEN 'Rapeseed'
           WHEN 100630 THEN 'Rice'
           WHEN 120110 THEN 'Soybeans'
           WHEN 120190 THEN 'Soybeans'
           WHEN 120810 THEN 'Soybeans'
           WHEN 150710 THEN 'Soybeans'
           WHEN 150790 THEN 'Soybeans'
           WHEN 230400 THEN 'Soybeans'
           WHEN 230800 THEN 'Soybeans'
           WHEN 170199 THEN 'Sugar'
           WHEN 151790 THEN 'Sunflower Oil'
           WHEN 230630 THEN 'Sunflower Oil'
           WHEN 100199 THEN 'Wheat'
           WHEN 110100 THEN 'Wheat'
           WHEN 110290 THEN 'Oats'
           WHEN 110311 THEN 'Wheat'
           WHEN 110319 THEN 'Oats'
           WHEN 110320 THEN 'Wheat'
           WHEN 230230 THEN 'Wheat'
           WHEN 230240 THEN 'Wheat'
           WHEN 271320 THEN 'Bitumen'
           WHEN 271490 THEN 'Bitumen'
           WHEN 271500 THEN 'Bitumen'
           WHEN 271410 THEN 'Bitumen'
           WHEN 252310 THEN 'Cement'
           WHEN 252321 THEN 'Cement'
           WHEN 252329 THEN 'Cement'
           WHEN 252330 THEN 'Cement'
           WHEN 252390 THEN 'Cement'
           WHEN 720110 THEN 'Iron Ore'
           WHEN 720120 THEN 'Iron Ore'
           WHEN 720150 THEN 'Iron Ore'
           WHEN 720211 THEN 'Iron Ore'
           WHEN 720219 THEN 'Iron Ore'
           WHEN 720221 THEN 'Iron Ore'
           WHEN 720229 THEN 'Iron Ore'
           WHEN 720241 THEN 'Iron Ore'
           WHEN 720299 THEN 'Iron Ore'
           WHEN 720310 THEN 'Iron Ore'
           WHEN 720390 THEN 'Iron Ore'
           WHEN 310210 THEN 'Urea'
           WHEN 721590 THEN 'Steel'
           WHEN 721610 THEN 'Steel'
           WHEN 721631 THEN 'Steel'
           WHEN 721632 THEN 'Steel'
           WHEN 721633 THEN 'Steel'
           WHEN 721691 THEN 'Steel'
           WHEN 721699 THEN 'Steel'
           WHEN 722530 THEN 'Steel'
           WHEN 720851 THEN 'Steel'
           WHEN 720890 THEN 'Steel'
           WHEN 721420 THEN 'Steel'
           WHEN 730300 THEN 'Steel'
           WHEN 732510 THEN 'Steel'
           WHEN 732591 THEN 'Steel'
           WHEN 732599 THEN 'Steel'
           WHEN 681011 THEN 'Concrete'
           WHEN 681019 THEN 'Concrete'
           WHEN 71310 THEN 'Legumes'
           WHEN 71320 THEN 'Legumes'
           WHEN 71331 THEN 'Legumes'
           WHEN 71332 THEN 'Legumes'
           WHEN 71333 THEN 'Legumes'
           WHEN 71334 THEN 'Legumes'
           WHEN 71335 THEN 'Legumes'
           WHEN 71339 THEN 'Legumes'
           WHEN 71340 THEN 'Legumes'
           WHEN 71350 THEN 'Legumes'
           WHEN 71360 THEN 'Legumes'
           WHEN 71390 THEN 'Legumes'
           WHEN 160414 THEN 'Tuna'
           WHEN 190211 THEN 'Pasta'
           WHEN 190219 THEN 'Pasta'
           WHEN 190220 THEN 'Pasta'
           WHEN 190230 THEN 'Pasta'
           WHEN 190240 THEN 'Couscous'
           WHEN 190110 THEN 'Infant Formula'
           WHEN 210210 THEN 'Yeast'
           WHEN 210220 THEN 'Yeast'
           ELSE 'Other' END AS commodity
FROM trade_flows f
LEFT JOIN trade_availability a ON f.reportercode = a.reportercode AND f.period = a.period
FULL OUTER JOIN commodity_crosswalk x ON f.cmdcode = x.comtrade_hs_codes
